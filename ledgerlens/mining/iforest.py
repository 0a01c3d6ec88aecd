"""Isolation forest on Spark.

Fitting: every tree takes psi = min(256, n) rows chosen by a seeded hash of
id (no driver collect of rows); trees are grown in parallel, one group per
tree, with ``applyInPandas``.  The forest (at most trees x (2 psi - 1) nodes)
is the only thing brought to the Spark driver; it is broadcast, and rows are
scored in Arrow batches with ``mapInPandas`` by walking all trees level by
level in numpy.  Lower scores are more anomalous; the reported score is the
raw score minus its ``share`` quantile, so negative means anomalous.
"""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from ledgerlens.mining.stats import average_path_length
from ledgerlens.session import ship_package

# Rank error of score cut-offs is about n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100000

NODE_SCHEMA = ("tree int, node int, feature int, threshold double, left int, right int, "
               "size long, depth int")


@dataclass
class Forest:
    """Flat node arrays per tree (feature -1 marks a leaf)."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    psi: int
    columns: list[str]


def _grow(x: np.ndarray, rng: np.random.Generator, max_depth: int) -> list[tuple]:
    """Nodes of one isolation tree as (node, feature, threshold, left, right, size, depth)."""
    nodes: list[list] = []

    def build(idx: np.ndarray, depth: int) -> int:
        me = len(nodes)
        nodes.append([me, -1, 0.0, -1, -1, len(idx), depth])
        if depth >= max_depth or len(idx) <= 1:
            return me
        sub = x[idx]
        lo, hi = sub.min(axis=0), sub.max(axis=0)
        usable = np.where(hi > lo)[0]
        if len(usable) == 0:
            return me
        f = int(rng.choice(usable))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = sub[:, f] < t
        nodes[me][1], nodes[me][2] = f, t
        nodes[me][3] = build(idx[go_left], depth + 1)
        nodes[me][4] = build(idx[~go_left], depth + 1)
        return me

    build(np.arange(len(x)), 0)
    return [tuple(n) for n in nodes]


def _unit(*cols) -> F.Column:
    """A uniform number in [0, 1) from a hash of the given columns."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 40)) / F.lit(float(1 << 40))


def _sample(matrix: DataFrame, n: int, trees: int, psi: int, seed: int) -> DataFrame:
    """(tree, row) pairs: each tree gets exactly psi rows, chosen by hashes of id.

    With plenty of rows each row joins at most one tree (one hash per row).
    Otherwise every tree takes the psi rows with the smallest hash of
    (id, tree); rows far above that rank are filtered before the per-tree
    ranking, and the filter is dropped if it ever leaves a tree short.
    """
    if n >= 4 * trees * psi:
        keep = 2.0 * trees * psi / n
        picked = (matrix.where(_unit(F.col("id"), F.lit(seed)) < F.lit(keep))
                        .withColumn("tree", F.pmod(F.xxhash64(F.col("id"), F.lit(seed), F.lit(3)),
                                                   F.lit(trees)).cast("int"))
                        .withColumn("_u", _unit(F.col("id"), F.lit(seed), F.lit(7))))
    else:
        every = (matrix.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
                       .withColumn("_u", _unit(F.col("id"), F.lit(seed), F.col("tree"))))
        keep = min(1.0, 4.0 * psi / max(n, 1))
        picked = every.where(F.col("_u") < F.lit(keep))
        if keep < 1.0:
            short = picked.groupBy("tree").count().where(F.col("count") >= psi).count() < trees
            if short:
                picked = every
    w = Window.partitionBy("tree").orderBy(F.col("_u"), F.col("id"))
    return picked.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= psi).drop("_r", "_u")


def fit_forest(matrix: DataFrame, columns: list[str], trees: int = 100, psi: int = 256,
               seed: int = 42, n: int | None = None) -> Forest:
    n = matrix.count() if n is None else n
    if n == 0:
        raise ValueError("cannot fit an isolation forest on no rows")
    ship_package(matrix.sparkSession)
    psi = min(psi, n)
    max_depth = int(math.ceil(math.log2(max(psi, 2))))
    sample = _sample(matrix.select("id", *columns), n, trees, psi, seed)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        tree = int(pdf["tree"].iloc[0])
        x = pdf.sort_values("id")[columns].to_numpy(dtype=float)
        rng = np.random.default_rng([seed, tree])
        rows = _grow(x, rng, max_depth)
        out = pd.DataFrame(rows, columns=["node", "feature", "threshold", "left", "right", "size", "depth"])
        out.insert(0, "tree", tree)
        return out

    return _forest(sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas(), psi, columns)


def _forest(nodes: pd.DataFrame, psi: int, columns: list[str]) -> Forest:
    """A forest from its nodes, one row each."""
    trees = int(nodes["tree"].max()) + 1
    width = int(nodes["node"].max()) + 1
    shape = (trees, width)
    arrays = {k: np.full(shape, -1 if k in ("feature", "left", "right") else 0,
                         dtype=float if k == "threshold" else np.int64)
              for k in ("feature", "threshold", "left", "right", "size", "depth")}
    t, nd = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
    for k in arrays:
        arrays[k][t, nd] = nodes[k].to_numpy()
    return Forest(psi=psi, columns=list(columns), **arrays)


def path_lengths(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Mean adjusted path length of each row over all trees."""
    trees, width = forest.feature.shape
    total = np.zeros(len(x))
    sizes, at = np.unique(forest.size, return_inverse=True)
    length = forest.depth + np.array([average_path_length(float(m)) for m in sizes])[at].reshape(forest.size.shape)
    # A leaf leads to itself, so all rows can take as many steps as the deepest tree has.
    leaf = forest.feature < 0
    feature = np.where(leaf, 0, forest.feature)
    own = np.arange(width)
    # Where a node leads if the row's value is not below its threshold, then if it is.
    follow = np.stack([np.where(leaf, own, forest.right), np.where(leaf, own, forest.left)], axis=-1).reshape(trees, -1)
    values, start = np.ascontiguousarray(x).ravel(), np.arange(len(x)) * x.shape[1]
    for t in range(trees):
        node = np.zeros(len(x), dtype=np.int64)
        for _ in range(int(forest.depth[t].max(initial=0))):
            below = values.take(start + feature[t].take(node)) < forest.threshold[t].take(node)
            node = follow[t].take(2 * node + below)
        total += length[t].take(node)
    return total / trees


def raw_scores(matrix: DataFrame, forest: Forest, out: str = "_iso_raw") -> DataFrame:
    """Append the raw score -2^(-E[h] / c(psi)) to every row (lower is more anomalous)."""
    spark = matrix.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(forest)
    norm = average_path_length(forest.psi)
    schema = T.StructType(list(matrix.schema.fields) + [T.StructField(out, T.DoubleType())])

    def score(batches):
        f = shared.value
        for pdf in batches:
            x = pdf[f.columns].to_numpy(dtype=float)
            h = path_lengths(f, x) if len(x) else np.zeros(0)
            pdf[out] = -np.power(2.0, -h / norm) if norm > 0 else -np.ones(len(x))
            yield pdf

    return matrix.mapInPandas(score, schema)


def isolation_forest(matrix: DataFrame, columns: list[str], share: float = 0.10, trees: int = 100,
                     seed: int = 42) -> DataFrame:
    """Append ``anomaly_score`` (raw minus its ``share`` quantile) and ``outlier_status``
    (-1 when the score is below 0, else 1)."""
    if not 0 < share <= 0.5:
        raise ValueError("the anomaly share must be in (0, 0.5]")
    forest = fit_forest(matrix, columns, trees=trees, seed=seed)
    scored = raw_scores(matrix, forest).cache()
    offset = scored.agg(F.percentile_approx("_iso_raw", share, QUANTILE_ACCURACY)).first()[0]
    return (scored.withColumn("anomaly_score", F.col("_iso_raw") - F.lit(offset))
                  .withColumn("outlier_status", F.when(F.col("anomaly_score") < 0, -1).otherwise(1))
                  .drop("_iso_raw"))


def save_detector(spark: SparkSession, forest: Forest, cutoff: float, path: str) -> None:
    """Write a fitted forest and the raw score below which a row is anomalous, as two Parquet tables."""
    tree, node = np.nonzero(forest.size)
    nodes = pd.DataFrame({"tree": tree, "node": node} | {
        k: getattr(forest, k)[tree, node] for k in ("feature", "threshold", "left", "right", "size", "depth")})
    spark.createDataFrame(nodes, NODE_SCHEMA).write.parquet(os.path.join(path, "nodes"))
    spark.createDataFrame([(forest.psi, forest.columns, cutoff)], "psi int, columns array<string>, cutoff double") \
        .write.parquet(os.path.join(path, "settings"))


def load_detector(spark: SparkSession, path: str) -> tuple[Forest, float]:
    """The forest and cut-off that ``save_detector`` wrote."""
    settings = spark.read.parquet(os.path.join(path, "settings")).first()
    # A forest has at most twice its sample size in nodes per tree.
    nodes = spark.read.parquet(os.path.join(path, "nodes")).toPandas()
    return _forest(nodes, settings["psi"], list(settings["columns"])), settings["cutoff"]


def score_with(matrix: DataFrame, forest: Forest, cutoff: float) -> DataFrame:
    """Append ``anomaly_score`` (0 at the cut-off) and ``outlier_status`` by a fitted detector."""
    return (raw_scores(matrix, forest).withColumn("anomaly_score", F.col("_iso_raw") - F.lit(cutoff))
            .withColumn("outlier_status", F.when(F.col("anomaly_score") < 0, -1).otherwise(1)).drop("_iso_raw"))
