"""Model preparation queries on the transfer feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.mining import matrix as mx
from ledgerlens.sources.raw import read_conformed, read_table


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One transfer per account and event time (lowest id), as modelling expects."""
    return mx.first_events(read_conformed(spark, data_dir, TRANSFER), TRANSFER.time_col)


def _columns(spark, data_dir):
    return mx.model_features(read_table(spark, data_dir, "feature_catalog"), "transfer")


def _stored_matrix(spark, data_dir):
    """The model matrix for jobs that read it more than once, so that its features are computed once."""
    return mx.transfer_matrix(spark, data_dir).checkpoint()


def transfer_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer model matrix: id and the modelled features as doubles."""
    return mx.transfer_matrix(spark, data_dir)


def feature_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of each modelled feature (scale 1 if constant)."""
    cols = _columns(spark, data_dir)
    stats = mx.column_stats(mx.transfer_matrix(spark, data_dir), cols)
    return mx.scaling_table(spark, stats, cols)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model matrix as z-scores."""
    cols = _columns(spark, data_dir)
    matrix = _stored_matrix(spark, data_dir)
    return mx.standardize(matrix, mx.column_stats(matrix, cols))


def feature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of modelled features."""
    cols = _columns(spark, data_dir)
    return mx.correlations(_stored_matrix(spark, data_dir), cols)


def prune_correlated(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Which modelled features survive dropping highly correlated ones."""
    cols = _columns(spark, data_dir)
    return mx.prune(mx.correlations(_stored_matrix(spark, data_dir), cols), cols, threshold)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of each modelled feature."""
    cols = _columns(spark, data_dir)
    return mx.quantiles(mx.transfer_matrix(spark, data_dir), cols, mx.DECILES)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Reproducible 80/20 train/test assignment of model-matrix rows."""
    return mx.transfer_matrix(spark, data_dir).select("id", mx.split_column(seed, test_share).alias("split"))


def balance_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """|1 / ln x| of each shifted in/out ratio, a separately named optional feature."""
    m = mx.transfer_matrix(spark, data_dir)
    return m.select("id", *[mx.closeness(F.col(f"inout{w}")).alias(f"closeness{w}") for w in ("5m", "30m", "1h")])
