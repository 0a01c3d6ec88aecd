"""Integer time axes shared by the window operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.functions.time import day_number, epoch_seconds

# Day number standing for "no event time": rows without a time form one group
# of their own, and the day column is never NULL, so (key, day) equi-joins line
# up with the (key, day) shuffle partitioning.
NULL_DAY = -(10 ** 9)

SEC = "_sec"
DAYCOL = "_day"


def with_time_axes(df: DataFrame, ts_col: str) -> DataFrame:
    """Add ``_sec`` (wall-clock epoch seconds, NULL when unknown) and ``_day``."""
    sec = epoch_seconds(F.col(ts_col))
    return (df.withColumn(SEC, sec)
              .withColumn(DAYCOL, F.coalesce(day_number(F.col(SEC)), F.lit(NULL_DAY).cast("long"))))


def drop_axes(df: DataFrame) -> DataFrame:
    return df.drop(SEC, DAYCOL)
