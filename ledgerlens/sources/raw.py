"""Reading raw event tables and conforming them to the event schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import Domain
from ledgerlens.functions.time import parse_event_time


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a stored table as it is (configuration tables, feature tables)."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """Scan raw events with the domain's declared schema, binding columns by name.

    Columns the schema does not name are never read; ids and codes are read
    as text, so leading zeros survive.
    """
    return spark.read.schema(domain.raw_schema).parquet(path)


def read_raw_csv(spark: SparkSession, path: str, domain: Domain) -> DataFrame:
    """Scan headed CSV event files, binding columns by header name.

    Every column is read as text (no type inference, so ids keep leading
    zeros), columns the domain does not name are dropped, missing ones are
    NULL, and the rest are cast to the declared types; values that do not
    cast become NULL.
    """
    text = (spark.read.option("header", True).option("inferSchema", False)
                 .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    present = set(text.columns)
    cols = []
    for f in domain.raw_schema.fields:
        src = F.col(f"`{f.name}`") if f.name in present else F.lit(None)
        cols.append(src.try_cast(f.dataType).alias(f.name))
    return text.select(*cols)


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan a stored feature table, by folder, file or glob (Parquet, or headed CSV)."""
    if fmt == "csv":
        return spark.read.option("header", True).option("inferSchema", True).csv(path)
    return spark.read.parquet(path)


def conform(raw: DataFrame, domain: Domain) -> DataFrame:
    """Parse event time and keep one row per id (repeated ids are exact copies)."""
    cols = [parse_event_time(F.col(c)).alias(c) if c == domain.time_col else F.col(c)
            for c in domain.columns]
    return raw.select(*cols).dropDuplicates(["id"])


def read_conformed(spark: SparkSession, data_dir: str, domain: Domain) -> DataFrame:
    """``conform(read_raw(...))`` for the domain's table in ``data_dir``."""
    return conform(read_raw(spark, table_path(data_dir, domain.name), domain), domain)
