"""Rule alerts kept current from a stream of transfers.

Every micro-batch is ingested, the feature table is refreshed incrementally
(only rows whose features can change are recomputed), and the published
transfer rules are evaluated on the refreshed table; the alert table is
replaced by the new version, so alerts whose conditions stopped holding are
withdrawn.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.plans.common import collect_config
from ledgerlens.plans.refresh import refresh_features
from ledgerlens.plans.rules import conditions, fire
from ledgerlens.sources.raw import read_table, table_path
from ledgerlens.streaming.store import EVENT_DAY, VersionedTable, ingest_batch, job_root, run_stream

ALERT_SCHEMA = "version int, rule_index int, id long, account_id string, transaction_date timestamp_ntz"


def transfer_conditions(spark: SparkSession, data_dir: str) -> list[dict]:
    conds = conditions(read_table(spark, data_dir, "rule_docs"), read_table(spark, data_dir, "feature_catalog"))
    return [r.asDict() for r in collect_config(conds.where(F.col("domain") == "transfer"), "rule conditions")]


def alerts_stream(spark: SparkSession, source: str, root: str, conds: list[dict],
                  files_per_batch: int | None = None) -> DataFrame:
    table = os.path.join(root, "conformed")
    features = VersionedTable(spark, os.path.join(root, "features"))
    alerts = VersionedTable(spark, os.path.join(root, "alerts"))

    def process(batch: DataFrame, batch_id: int) -> None:
        new = ingest_batch(spark, batch, TRANSFER, table, os.path.join(root, "staged", f"batch={batch_id}"))
        if alerts.version() is not None and alerts.version() >= batch_id + 1:
            return
        if features.version() is None or features.version() < batch_id + 1:
            every = spark.read.parquet(table).drop(EVENT_DAY)
            features.commit(refresh_features(every, new.drop(EVENT_DAY), features.read()), batch_id + 1)
        current = features.read()
        fired = fire(current.withColumn("_t", F.col(TRANSFER.time_col)), "transfer", conds,
                     ["id", "account_id", "_t"])
        alerts.commit(fired.select("version", "rule_index", "id", "account_id",
                                   F.col("_t").alias("transaction_date")), batch_id + 1)

    run_stream(spark, source, TRANSFER, os.path.join(root, "checkpoint"), process, files_per_batch)
    current = alerts.read()
    return current if current is not None else spark.createDataFrame([], ALERT_SCHEMA)


def stream_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of every published transfer rule, maintained from a stream of transfers."""
    source = table_path(data_dir, TRANSFER.name)
    return alerts_stream(spark, source, job_root(spark, "rule_alerts", source), transfer_conditions(spark, data_dir))
