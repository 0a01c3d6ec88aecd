"""Writers: overwrite semantics, optional single file, external tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet; returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Overwrite ``path`` with headed CSV; one file only when asked for."""
    out = df.repartition(1) if single_file else df
    # Values keep their spaces: the CSV writer trims them unless told not to.
    (out.write.mode("overwrite").option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def register_table(spark: SparkSession, name: str, path: str, partitioned: bool = False) -> None:
    """(Re)declare an external Parquet table over ``path``."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    if partitioned:
        spark.catalog.recoverPartitions(name)
