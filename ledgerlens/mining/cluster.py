"""Clustering of anomalies and forest importance, on MLlib."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, functions as F

from ledgerlens.mining.stats import knee

SMALL_OUTLIER_SET = 200
ROWS_PER_CLUSTER = 100
MAX_CLUSTERS = 20


ROWS_PER_FIT_PARTITION = 100_000


def _vectors(df: DataFrame, columns: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=out, handleInvalid="keep").transform(df)


def fixed_layout(df: DataFrame, n: int) -> DataFrame:
    """Rows laid out by a hash of id and sorted by id in every partition.

    MLlib's seeded k-means still depends on how rows are partitioned; fixing
    the layout from the data alone makes the clustering reproducible.
    """
    parts = max(1, -(-n // ROWS_PER_FIT_PARTITION))
    return df.repartition(parts, "id").sortWithinPartitions("id")


def inertia_one(df: DataFrame, columns: list[str]) -> float:
    """Within-cluster sum of squares for a single cluster (n times the total variance)."""
    row = df.agg(F.count(F.lit(1)).alias("n"), *[F.var_pop(c).alias(c) for c in columns]).first()
    return float(row["n"] * sum((row[c] or 0.0) for c in columns))


def inertia_curve(outliers: DataFrame, columns: list[str], ks: list[int], seed: int = 42,
                  parallel: int = 8) -> list[tuple[int, float]]:
    """Within-cluster sum of squares for each k.

    The fits are independent, so up to ``parallel`` of them are submitted
    at once from driver threads; each is itself a distributed MLlib job.
    The vectors are stored, not cached: MLlib keeps decoded vectors for its
    iterations only when its input is not cached, and else decodes them in each.
    """
    vec = _vectors(fixed_layout(outliers, outliers.count()), columns).select("features").checkpoint(eager=True)

    def cost(k: int) -> tuple[int, float]:
        if k == 1:
            return 1, inertia_one(outliers, columns)
        model = KMeans(k=k, seed=seed, featuresCol="features").fit(vec)
        return k, float(model.summary.trainingCost)

    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(ks)))) as pool:
        return list(pool.map(cost, ks))


def choose_k(outliers: DataFrame, columns: list[str], seed: int = 42, m: int | None = None) -> tuple[int, list]:
    """1 for at most 200 anomalies; else the knee of inertia over k = 1 .. min(m // 100, 20) - 1,
    falling back to min(m // 100, 20)."""
    m = outliers.count() if m is None else m
    if m <= SMALL_OUTLIER_SET:
        return 1, []
    if "id" not in outliers.columns:
        raise ValueError("choose_k needs the id column to fix the row layout")
    top = min(m // ROWS_PER_CLUSTER, MAX_CLUSTERS)
    curve = inertia_curve(outliers, columns, list(range(1, top)), seed)
    k = knee([c[0] for c in curve], [c[1] for c in curve])
    return (int(k) if k is not None else top), curve


def cluster_outliers(outliers: DataFrame, columns: list[str], k: int, seed: int = 42) -> DataFrame:
    """Append ``label``: a k-means cluster, numbered by centroid order for stable output."""
    if k <= 1:
        return outliers.withColumn("label", F.lit(0))
    vec = _vectors(fixed_layout(outliers, outliers.count()), columns)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="_c").fit(vec)
    centres = [tuple(c) for c in model.clusterCenters()]
    order = sorted(range(len(centres)), key=lambda i: centres[i])
    remap = F.create_map(*[x for new, old in enumerate(order) for x in (F.lit(old), F.lit(new))])
    return model.transform(vec).withColumn("label", remap[F.col("_c")]).drop("features", "_c")


def silhouette(clustered: DataFrame, columns: list[str]) -> float | None:
    """Mean silhouette of the clustering with MLlib's squared-Euclidean distance (None for one cluster)."""
    if clustered.select("label").distinct().limit(2).count() < 2:
        return None
    vec = _vectors(clustered, columns)
    ev = ClusteringEvaluator(featuresCol="features", predictionCol="label", distanceMeasure="squaredEuclidean")
    return float(ev.evaluate(vec.withColumn("label", F.col("label").cast("double"))))


def feature_importance(scored: DataFrame, columns: list[str], trees: int = 100, depth: int = 10,
                       seed: int = 42) -> DataFrame:
    """Random-forest importance of each feature for predicting the anomaly flag."""
    data = _vectors(scored, columns).withColumn("_y", (F.col("outlier_status") == -1).cast("double"))
    model = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, labelCol="_y",
                                   featuresCol="features").fit(data)
    imp = np.asarray(model.featureImportances.toArray(), dtype=float)
    rows = [(c, float(imp[i])) for i, c in enumerate(columns)]
    rows.sort(key=lambda r: (-r[1], r[0]))
    ranked = [(c, v, i + 1) for i, (c, v) in enumerate(rows)]
    return scored.sparkSession.createDataFrame(ranked, "feature string, importance double, rank int")


def top_features(importance: DataFrame, n: int) -> DataFrame:
    """The n most important features, ties broken by name."""
    if not 1 <= n:
        raise ValueError("n must be positive")
    return importance.orderBy(F.desc("importance"), F.asc("feature")).limit(n)
