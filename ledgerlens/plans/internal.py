"""Back-office corrections: daily rank of corrected transactions per officer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import CORRECTION_CODES, INTERNAL
from ledgerlens.operators import daily_dense_rank, drop_axes
from ledgerlens.plans.common import conformed_with_axes, written


def reversals(df: DataFrame) -> DataFrame:
    return df.where(F.col("reversal_code").isin(list(CORRECTION_CODES)))


def with_corrections(reversal_rows: DataFrame) -> DataFrame:
    return daily_dense_rank(reversal_rows, "user_id", "transaction_id_orig", "correction")


def internal_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of the corrected transaction within officer and day."""
    df = reversals(conformed_with_axes(spark, data_dir, INTERNAL))
    return with_corrections(df).select("id", "correction")


def internal_features(conformed_with_time: DataFrame) -> DataFrame:
    return drop_axes(with_corrections(reversals(conformed_with_time))).select(*INTERNAL.columns, "correction")


def build_internal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The internal-correction feature table, written as Parquet."""
    return written(spark, internal_features(conformed_with_axes(spark, data_dir, INTERNAL)),
                   "internal_txn_features")
