"""Streams and incremental refresh end equal to the batch results, across restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.plans import transfer as tp
from ledgerlens.plans.refresh import refresh_features, refresh_transfer_features
from ledgerlens.plans.rules import apply_rules
from ledgerlens.plans import transfer_sql
from ledgerlens.sources import raw_sql
from ledgerlens.sources.raw import read_conformed
from ledgerlens.streaming.alerts import alerts_stream, transfer_conditions
from ledgerlens.streaming.counts import counts_stream
from ledgerlens.streaming.ingest import ingest_stream
from tests.helpers import assert_frames_match, assert_matches_sql


def _chunks(data_dir, n=4):
    """The transfer table cut into arrival-ordered (id-ordered) files, plus one file of repeated
    rows made up for the test (copies of every seventh row)."""
    table = pq.read_table(os.path.join(data_dir, "transfer.parquet")).to_pandas().sort_values("id")
    size = -(-len(table) // n)
    parts = [table.iloc[i * size:(i + 1) * size] for i in range(n)]
    parts.insert(2, table.iloc[::7])
    return parts


def _feed(folder, parts):
    for i, p in enumerate(parts):
        p.to_parquet(os.path.join(folder, f"arrival_{i:03d}.parquet"), index=False)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="stream-test-")


def test_ingest_survives_restart(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts = _chunks(sf0001)
    _feed(src, parts[:2])
    root = os.path.join(scratch, "out")
    ingest_stream(spark, src, root, files_per_batch=1)
    _feed(src, parts)
    out = ingest_stream(spark, src, root, files_per_batch=1)
    assert_matches_sql(out, sf0001, raw_sql.CONFORM_TRANSFER_SQL, ["id"])


def test_counts_stream_equals_batch_counts(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts = _chunks(sf0001)
    _feed(src, parts[:3])
    root = os.path.join(scratch, "out")
    counts_stream(spark, src, root, files_per_batch=1)
    _feed(src, parts)
    out = counts_stream(spark, src, root, files_per_batch=2)
    assert_matches_sql(out, sf0001, transfer_sql.TRANSFER_COUNTS_SQL, ["id"])


def test_alerts_stream_equals_rule_hits(spark, sf0001, scratch):
    src = os.path.join(scratch, "src")
    os.makedirs(src)
    parts = _chunks(sf0001, 3)
    _feed(src, parts)
    out = alerts_stream(spark, src, os.path.join(scratch, "out"), transfer_conditions(spark, sf0001),
                        files_per_batch=2).toPandas()
    want = apply_rules(spark, sf0001).where("domain = 'transfer'").select("version", "rule_index", "id").toPandas()
    assert_frames_match(out[["version", "rule_index", "id"]], want, ["version", "rule_index", "id"])


def test_refresh_equals_rebuild(spark, sf0001):
    got = refresh_transfer_features(spark, sf0001, run_days=40).toPandas()
    want = tp.build_transfer_features(spark, sf0001).toPandas()
    assert_frames_match(got, want, ["id"])


def test_refresh_computes_windows_only_near_new_transfers(spark, sf0001, monkeypatch):
    """A later transfer changes other rows across midnight and without a sender; far days keep their windows."""
    rows = read_conformed(spark, sf0001, TRANSFER).where("account_id is not null").orderBy("id").limit(60)
    hour = F.expr("timestamp_ntz'2024-03-01 22:10:00' + make_dt_interval(id % 9 * 3, id % 5, id % 7 * 7)")
    # Made-up accounts that send to each other, some without a number.
    rows = (rows.withColumn("transaction_date", F.when(F.col("id") % 11 > 0, hour))
                .withColumn("account_id", F.when(F.col("id") % 6 > 0, F.concat(F.lit("a"), F.col("id") % 3)))
                .withColumn("dest_account_id", F.when(F.col("id") % 7 > 0, F.concat(F.lit("a"), F.col("id") % 4)))).checkpoint()
    # The last transfers of one day arrive late.
    late = F.coalesce(F.col("transaction_date").between("2024-03-07 23:00:00", "2024-03-08 00:00:00"), F.col("id") % 2 == 0)
    new, before = rows.where(late), rows.where(~late)
    assert new.count() and before.count()
    old = tp.transfer_features(before).checkpoint()
    seen = []
    windows = tp.with_daily_features
    monkeypatch.setattr(tp, "with_daily_features", lambda df, inflows: seen.append(df) or windows(df, inflows))
    got = refresh_features(rows, new, old).toPandas()
    assert seen[0].count() < rows.count()
    monkeypatch.undo()
    assert_frames_match(got, tp.transfer_features(rows).toPandas(), ["id"])
