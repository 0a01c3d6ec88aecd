"""Small helpers shared by the per-domain plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.collect import MAX_CONFIG_ROWS, collect_config
from ledgerlens.domains import Domain
from ledgerlens.operators import with_time_axes
from ledgerlens.session import output_path
from ledgerlens.sources.raw import read_conformed, read_table
from ledgerlens.sources.sinks import write_parquet

__all__ = ["MAX_CONFIG_ROWS", "collect_config", "conformed_with_axes", "listed_products", "written"]


def conformed_with_axes(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    return with_time_axes(read_conformed(spark, data_dir, domain), domain.time_col)


def listed_products(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the phone and wallet products destination counts are limited to."""
    scope = read_table(spark, data_dir, "product_scope").where(F.col("phone_segment"))
    return sorted(r[0] for r in collect_config(scope.select("transaction_type_name"), "product_scope"))


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Overwrite the named output table with ``df`` and return the stored table."""
    path = write_parquet(df, output_path(spark, name))
    return spark.read.parquet(path)
