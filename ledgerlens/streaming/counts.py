"""Trailing transfer counts kept current from a stream, late rows included."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.functions.time import DAY
from ledgerlens.plans import transfer as tp
from ledgerlens.plans.common import collect_config
from ledgerlens.sources.raw import table_path
from ledgerlens.streaming.store import EVENT_DAY, VersionedTable, ingest_batch, job_root, run_stream

COUNT_COLUMNS = list(tp.COUNT_WINDOWS)


def update_counts(all_rows: DataFrame, new_rows: DataFrame, old: DataFrame | None) -> DataFrame:
    """Counts table after ``new_rows`` joined ``all_rows``.

    A new row at t changes the counts of its sender's rows in [t, t + 1 h],
    so only the senders' rows on the touched days (and the day after) are
    recounted, over those days and the day before as context.
    """
    longest = max(tp.COUNT_WINDOWS.values())
    senders = new_rows.where(F.col("account_id").isNotNull()).select("account_id").distinct()
    touched = set()
    for r in collect_config(new_rows.where(F.col(EVENT_DAY).isNotNull()).select(EVENT_DAY).distinct(), "days"):
        touched |= {r[0], r[0] + dt.timedelta(days=-(-longest // DAY))}
    context_days = touched | {d - dt.timedelta(days=1) for d in touched}
    context = all_rows.join(senders, "account_id", "left_semi").where(F.col(EVENT_DAY).isin(sorted(context_days)))
    counted = tp.with_counts(tp.prepare(context.drop(EVENT_DAY)).withColumn(EVENT_DAY, F.to_date(TRANSFER.time_col)))
    recounted = counted.where(F.col(EVENT_DAY).isin(sorted(touched))).select("id", *COUNT_COLUMNS)
    zeros = (new_rows.where(F.col("account_id").isNull() | F.col(TRANSFER.time_col).isNull())
                     .select("id", *[F.lit(0).cast("long").alias(c) for c in COUNT_COLUMNS]))
    changed = recounted.unionByName(zeros)
    if old is None:
        return changed
    return old.join(changed.select("id"), "id", "left_anti").unionByName(changed)


def counts_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    table = os.path.join(root, "conformed")
    counts = VersionedTable(spark, os.path.join(root, "counts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ingest_batch(spark, batch, TRANSFER, table, os.path.join(root, "staged", f"batch={batch_id}"))
        if counts.version() is not None and counts.version() >= batch_id + 1:
            return
        updated = update_counts(spark.read.parquet(table), new, counts.read())
        counts.commit(updated, batch_id + 1)

    run_stream(spark, source, TRANSFER, os.path.join(root, "checkpoint"), process, files_per_batch)
    current = counts.read()
    return current if current is not None else spark.createDataFrame(
        [], "id long, " + ", ".join(f"{c} long" for c in COUNT_COLUMNS))


def stream_transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing transfer counts per sender, maintained from a stream of transfers."""
    source = table_path(data_dir, TRANSFER.name)
    return counts_stream(spark, source, job_root(spark, "transfer_counts", source))
