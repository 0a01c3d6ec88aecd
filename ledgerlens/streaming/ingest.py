"""Continuous ingest of raw transfers into the conformed transfer table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.domains import TRANSFER
from ledgerlens.sources.raw import table_path
from ledgerlens.streaming.store import ingest_batch, job_root, run_stream


def ingest_stream(spark: SparkSession, source: str, root: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream ``source`` into ``root``/conformed; safe to stop and rerun (resumes from its checkpoint)."""
    table = os.path.join(root, "conformed")

    def process(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(spark, batch, TRANSFER, table, os.path.join(root, "staged", f"batch={batch_id}"))

    run_stream(spark, source, TRANSFER, os.path.join(root, "checkpoint"), process, files_per_batch)
    return spark.read.parquet(table).select(*TRANSFER.columns)


def stream_transfer_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed transfers maintained from a stream of raw transfers (late and repeated rows included)."""
    source = table_path(data_dir, TRANSFER.name)
    return ingest_stream(spark, source, job_root(spark, "transfer_ingest", source))
