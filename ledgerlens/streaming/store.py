"""Storage helpers for incremental jobs: staged batches, day-partitioned ingest, versioned tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import Domain
from ledgerlens.plans.common import collect_config
from ledgerlens.session import output_path
from ledgerlens.sources.raw import conform

EVENT_DAY = "event_day"


def job_root(spark: SparkSession, name: str, source: str) -> str:
    """A folder for one incremental job over one source, below the shared working folder."""
    tag = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:10]
    return output_path(spark, os.path.join("incremental", f"{name}-{tag}"))


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


class VersionedTable:
    """A table rewritten whole per commit; readers see the newest committed version.

    A commit writes ``v=<n>`` and then appends ``n`` to a small version log,
    so a crash between the two leaves the previous version current and a
    replayed commit simply rewrites the same folder.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.log = os.path.join(root, "_versions")

    def version(self) -> int | None:
        log = try_read(self.spark, self.log)
        return None if log is None else log.agg(F.max("version")).first()[0]

    def read(self) -> DataFrame | None:
        v = self.version()
        return None if v is None else self.spark.read.parquet(os.path.join(self.root, f"v={v}"))

    def commit(self, df: DataFrame, version: int) -> DataFrame:
        path = os.path.join(self.root, f"v={version}")
        df.write.mode("overwrite").parquet(path)
        self.spark.createDataFrame([(int(version),)], "version long").write.mode("append").parquet(self.log)
        return self.spark.read.parquet(path)


def _days_filter(days: list) -> F.Column:
    real = [d for d in days if d is not None]
    cond = F.col(EVENT_DAY).isin(real) if real else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(EVENT_DAY).isNull()
    return cond


def ingest_batch(spark: SparkSession, raw_batch: DataFrame, domain: Domain, table: str, stage: str) -> DataFrame:
    """Append a batch's new ids to the conformed table; return the batch's new rows.

    Copies of an id are exact, so they share an event day: the batch is
    checked only against the table partitions of the days it touches.  The
    new rows are staged first, so a replayed batch returns the same rows and
    its append skips ids that are already in the table.
    """
    staged = try_read(spark, stage)
    if staged is None:
        rows = conform(raw_batch, domain).withColumn(EVENT_DAY, F.to_date(domain.time_col))
        days = [r[0] for r in collect_config(rows.select(EVENT_DAY).distinct(), "batch event days")]
        current = try_read(spark, table)
        if current is not None and days:
            rows = rows.join(current.where(_days_filter(days)).select("id"), "id", "left_anti")
        rows.write.mode("overwrite").parquet(stage)
        staged = spark.read.parquet(stage)
    days = [r[0] for r in collect_config(staged.select(EVENT_DAY).distinct(), "batch event days")]
    current = try_read(spark, table)
    fresh = staged
    if current is not None and days:
        fresh = staged.join(current.where(_days_filter(days)).select("id"), "id", "left_anti")
    fresh.write.mode("append").partitionBy(EVENT_DAY).parquet(table)
    return staged


def run_stream(spark: SparkSession, source: str, domain: Domain, checkpoint: str, process,
               files_per_batch: int | None = None) -> None:
    """Read ``source`` as a file stream with the raw schema and process every
    available batch with ``process(batch_df, batch_id)``; returns when done."""
    reader = spark.readStream.schema(domain.raw_schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        # A stream source is a folder: watch the file's folder for that one name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    query = (reader.parquet(source).writeStream.foreachBatch(process)
                   .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
