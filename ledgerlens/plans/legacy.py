"""Lookback extracts and the legacy ingest jobs built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.operators import drop_axes, with_time_axes
from ledgerlens.plans import transfer as tp
from ledgerlens.session import output_path
from ledgerlens.sources.raw import conform, read_raw, table_path
from ledgerlens.sources.sinks import register_table, write_parquet

LOOKBACK_DAYS = 180
DEFAULT_AS_OF = "2024-12-31"


class EmptyExtract(RuntimeError):
    """No row falls in the requested lookback window."""


def lookback(raw: DataFrame, as_of: str, days: int = LOOKBACK_DAYS) -> DataFrame:
    """Conformed rows whose event date lies in [as_of - days, as_of].

    The window is first applied to the raw text as a plain string range, so
    Parquet row groups outside it are skipped at the scan; valid event text
    starts with the zero-padded date, which orders like the date itself.
    The exact test on the parsed time follows.
    """
    end = dt.date.fromisoformat(as_of)
    start = end - dt.timedelta(days=days)
    text = F.col(TRANSFER.time_col)
    pruned = raw.where((text >= F.lit(start.isoformat())) & (text < F.lit((end + dt.timedelta(days=1)).isoformat())))
    day = F.to_date(F.col(TRANSFER.time_col))
    return conform(pruned, TRANSFER).where(day.between(F.lit(start), F.lit(end)))


def extract(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF, mode: str = "skip",
            name: str = "transfer_extract") -> DataFrame:
    """Extract the lookback window and store it; an empty extract is skipped or fails."""
    if mode not in ("skip", "fail"):
        raise ValueError("mode must be 'skip' or 'fail'")
    rows = lookback(read_raw(spark, table_path(data_dir, TRANSFER.name), TRANSFER), as_of)
    if rows.isEmpty():
        if mode == "fail":
            raise EmptyExtract(f"no transfers in the {LOOKBACK_DAYS} days up to {as_of}")
        return rows
    path = write_parquet(rows, output_path(spark, name))
    return spark.read.parquet(path)


def extract_transfer_lookback(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                              mode: str = "skip") -> DataFrame:
    """Transfers of the 180 days up to ``as_of``, as stored by the extract."""
    return extract(spark, data_dir, as_of, mode)


def _ingest(spark: SparkSession, rows: DataFrame, name: str, table: str | None) -> DataFrame:
    path = write_parquet(rows, output_path(spark, name))
    if table:
        register_table(spark, table, path)
    return spark.read.parquet(path)


def ingest_foreign_transfers(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                             mode: str = "skip", table: str = "transfer_country") -> DataFrame:
    """Daily rank of transfers from accounts registered abroad, over the extract,
    stored as Parquet and declared as an external table."""
    ext = extract(spark, data_dir, as_of, mode)
    ranked = drop_axes(tp.with_foreign(with_time_axes(ext, TRANSFER.time_col)))
    ranked = ranked.select(*TRANSFER.columns, "trx_country")
    if ext.isEmpty():
        return ranked
    return _ingest(spark, ranked, "transfer_country", table)


def ingest_transfer_fan(spark: SparkSession, data_dir: str, as_of: str = DEFAULT_AS_OF,
                        mode: str = "skip", table: str = "transfer_fan") -> DataFrame:
    """Daily fan-out and fan-in ranks over the extract, stored as Parquet."""
    ext = extract(spark, data_dir, as_of, mode)
    ranked = drop_axes(tp.with_fan_in(tp.with_fan_out(with_time_axes(ext, TRANSFER.time_col))))
    ranked = ranked.select(*TRANSFER.columns, "dest_acc", "acc")
    if ext.isEmpty():
        return ranked
    return _ingest(spark, ranked, "transfer_fan", table)
