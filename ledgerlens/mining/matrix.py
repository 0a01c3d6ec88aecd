"""The model matrix and its column statistics.

The matrix is one row per (account, event time) with the catalogued features
as doubles.  Statistics (means, scales, correlations, quantiles) are single
aggregation passes; only their model-sized results reach the Spark driver.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.plans.common import collect_config
from ledgerlens.session import ship_package
from ledgerlens.sources.raw import read_conformed, read_table

# In/out ratios are shifted off zero before modelling.
RATIO_SHIFT = 0.001
# Value reported for a ratio of exactly 1 by balance closeness.
BALANCED = 300000.0


def model_features(catalog: DataFrame, domain: str) -> list[str]:
    """Modelled features of a domain, in model order."""
    rows = collect_config(catalog.where((F.col("domain") == domain) & F.col("model_order").isNotNull())
                          .select("feature", "model_order"), "feature_catalog")
    return [r["feature"] for r in sorted(rows, key=lambda r: r["model_order"])]


def first_events(df: DataFrame, time_col: str, key: str = "account_id") -> DataFrame:
    """(lowest id, key, time) per (key, time) among rows with a time; a NULL key is one value.

    A plain grouped minimum, so even a (key, time) holding a large share of
    all rows is reduced map-side before any shuffle.
    """
    return (df.where(F.col(time_col).isNotNull()).groupBy(key, time_col)
              .agg(F.min("id").alias("id")).select("id", key, time_col))


def dedupe_events(df: DataFrame, time_col: str, key: str = "account_id") -> DataFrame:
    """The rows of ``df`` kept by ``first_events``."""
    return df.join(first_events(df, time_col, key).select("id"), "id", "left_semi")


def model_matrix(features: DataFrame, columns: list[str], time_col: str) -> DataFrame:
    """id + features as doubles: NULLs become 0 and in/out ratios get the shift."""
    rows = dedupe_events(features, time_col)
    outs = []
    for c in columns:
        v = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        if c.startswith("inout"):
            v = v + F.lit(RATIO_SHIFT)
        outs.append(v.alias(c))
    return rows.select("id", *outs)


def transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerlens.plans.transfer import event_features
    feats = event_features(read_conformed(spark, data_dir, TRANSFER))
    cols = model_features(read_table(spark, data_dir, "feature_catalog"), "transfer")
    return model_matrix(feats, cols, TRANSFER.time_col)


def column_stats(matrix: DataFrame, columns: list[str]) -> dict[str, tuple[float, float]]:
    """{column: (mean, scale)} with the population deviation, scale 1 when it is 0.

    A constant column is told by its extremes, as its computed deviation may be a rounding error.
    """
    aggs = []
    for c in columns:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}"), F.min(c).alias(f"l_{c}"), F.max(c).alias(f"h_{c}")]
    row = matrix.agg(*aggs).first()
    stats = {}
    for c in columns:
        mean, sd = row[f"m_{c}"], row[f"s_{c}"]
        if mean is not None and row[f"l_{c}"] == row[f"h_{c}"]:
            mean, sd = row[f"l_{c}"], 0.0
        stats[c] = (mean if mean is not None else 0.0, sd if sd else 1.0)
    return stats


def scaling_table(spark: SparkSession, stats: dict[str, tuple[float, float]], columns: list[str]) -> DataFrame:
    rows = [(c, i + 1, float(stats[c][0]), float(stats[c][1])) for i, c in enumerate(columns)]
    return spark.createDataFrame(rows, "feature string, model_order int, mean double, scale double")


def standardize(matrix: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    cols = []
    for c in matrix.columns:
        if c in stats:
            mean, scale = stats[c]
            cols.append(((F.col(c) - F.lit(mean)) / F.lit(scale)).alias(c))
        else:
            cols.append(F.col(c))
    return matrix.select(*cols)


def unstandardize(zs: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """The inverse of ``standardize``: x = z * scale + mean."""
    return zs.select(*[((F.col(c) * F.lit(stats[c][1])) + F.lit(stats[c][0])).alias(c) if c in stats else F.col(c)
                       for c in zs.columns])


def gram(df: DataFrame, columns: list[str], center=None):
    """(n, column sums, cross-product matrix) of ``columns`` minus ``center``.

    Every task folds its Arrow batches into one p x p partial product with
    numpy; the partials are summed by a Spark aggregation keyed by matrix
    cell, so the Spark driver receives p * p + p + 1 numbers.
    """
    ship_package(df.sparkSession)
    p = len(columns)
    shift = np.zeros(p) if center is None else np.asarray(center, dtype=float)

    def partial(batches):
        n, s, g = 0.0, np.zeros(p), np.zeros((p, p))
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float) - shift
            n += len(x)
            s += x.sum(axis=0)
            g += x.T @ x
        yield pd.DataFrame({"k": np.arange(1 + p + p * p), "v": np.concatenate([[n], s, g.ravel()])})

    cells = (df.select(*columns).mapInPandas(partial, "k int, v double")
               .groupBy("k").agg(F.sum("v").alias("v")).collect())
    v = np.zeros(1 + p + p * p)
    for r in cells:
        v[r["k"]] = r["v"]
    return int(round(v[0])), v[1:1 + p], v[1 + p:].reshape(p, p)


def covariance(df: DataFrame, columns: list[str], center=None):
    """(n, mean, population covariance) from one pass; ``center`` near the mean keeps it accurate."""
    n, s, g = gram(df, columns, center)
    p = len(columns)
    shift = np.zeros(p) if center is None else np.asarray(center, dtype=float)
    if n == 0:
        return 0, shift, np.zeros((p, p))
    m = s / n
    return n, m + shift, g / n - np.outer(m, m)


def correlations(matrix: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson r of every pair (a before b in model order); NaN when a column is constant.

    Means come from one aggregation, the centred cross-products from one
    numpy-per-task pass.
    """
    stats = column_stats(matrix, columns)
    _, _, cov = covariance(matrix, columns, [stats[c][0] for c in columns])
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    out = []
    for i in range(len(columns)):
        for j in range(i + 1, len(columns)):
            if sd[i] <= 1e-12 * max(1.0, abs(stats[columns[i]][0])) or sd[j] <= 1e-12 * max(1.0, abs(stats[columns[j]][0])):
                r = float("nan")
            else:
                r = float(max(-1.0, min(1.0, cov[i, j] / (sd[i] * sd[j]))))
            out.append((columns[i], columns[j], r))
    spark = matrix.sparkSession
    return spark.createDataFrame(out, "feature_a string, feature_b string, r double")


def prune(corr: DataFrame, columns: list[str], threshold: float = 0.8) -> DataFrame:
    """Keep a feature unless |r| > threshold with any earlier feature (kept or not); NaN never drops."""
    spark = corr.sparkSession
    order = spark.createDataFrame([(c, i + 1) for i, c in enumerate(columns)], "feature string, model_order int")
    worst = (corr.where(~F.isnan("r"))
                 .groupBy(F.col("feature_b").alias("feature")).agg(F.max(F.abs("r")).alias("_m")))
    return (order.join(worst, "feature", "left")
                 .select("feature", "model_order", F.coalesce(F.col("_m") <= threshold, F.lit(True)).alias("kept")))


def kept_features(corr: DataFrame, columns: list[str], threshold: float = 0.8) -> list[str]:
    rows = prune(corr, columns, threshold).collect()
    keep = {r["feature"] for r in rows if r["kept"]}
    return [c for c in columns if c in keep]


def quantiles(matrix: DataFrame, columns: list[str], probs: list[float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per column (rank error about n / accuracy)."""
    row = matrix.agg(*[F.percentile_approx(c, probs, accuracy).alias(c) for c in columns]).first()
    out = [(c, float(q), float(v)) for c in columns for q, v in zip(probs, row[c] or [None] * len(probs))]
    return matrix.sparkSession.createDataFrame(out, "feature string, q double, value double")


def split_column(seed: int, test_share: float = 0.2):
    """'test' or 'train' from a seeded hash of id: independent of partitioning."""
    u = F.pmod(F.xxhash64(F.col("id"), F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return F.when(u < F.lit(test_share), F.lit("test")).otherwise(F.lit("train"))


def closeness(x):
    """|1 / ln x|, and the fixed large value at x = 1."""
    return F.when(x == 1.0, F.lit(BALANCED)).otherwise(F.abs(F.lit(1.0) / F.log(x)))


DECILES = [round(0.1 * k, 1) for k in range(1, 10)]

