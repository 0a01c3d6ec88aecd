"""Intermediate tables in the cluster's shared folder, and joins with sides of a checked size."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, functions as F

from ledgerlens.session import output_path


# Executors drop a query's shuffle files when it ends; a table that is written needs them no more.
_DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, name: str) -> str:
    """Write ``df`` to a new folder and return its path."""
    spark = df.sparkSession
    path = output_path(spark, f"corpus/{name}-{uuid.uuid4().hex}")
    before = spark.conf.get(_DROP_SHUFFLES)
    spark.conf.set(_DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_DROP_SHUFFLES, before)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below ``spark.checkpoint.dir`` and read it back.

    What follows no longer depends on the executors that computed it.  The
    folder's name is new for each call; it can be removed once the results are
    no longer read.
    """
    return df.sparkSession.read.schema(df.schema).parquet(_write(df, name))


@contextmanager
def stored_for(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``stored``, for a large table that nothing reads after the block: its folder goes then."""
    spark = df.sparkSession
    path = _write(df, name)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark a stored, narrow table for broadcasting if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
