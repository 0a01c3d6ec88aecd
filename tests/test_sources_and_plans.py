"""Sources round-trip, plans avoid unsafe operators, results do not depend on partitioning."""

import os
import tempfile

import pytest

from ledgerlens.domains import DOMAINS, TRANSFER
from ledgerlens.plans import activity, bill, internal, withdrawal
from ledgerlens.plans import transfer as tp
from ledgerlens.plans.common import conformed_with_axes, listed_products
from ledgerlens.sources import conform, read_raw, read_raw_csv, table_path, write_csv, write_parquet
from tests.helpers import assert_frames_match

UNSAFE = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
          "SinglePartition")


@pytest.mark.parametrize("name", sorted(DOMAINS))
def test_csv_round_trip_binds_by_name(spark, sf0001, name):
    domain = DOMAINS[name]
    raw = read_raw(spark, table_path(sf0001, name), domain)
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), name)
    write_csv(raw.select(*reversed(raw.columns)), out, single_file=True)
    back = read_raw_csv(spark, out, domain)
    assert back.columns == raw.columns
    assert_frames_match(conform(back, domain).toPandas(), conform(raw, domain).toPandas(), ["id"])


def test_parquet_sink_overwrites(spark, sf0001):
    raw = read_raw(spark, table_path(sf0001, "internal_txn"), DOMAINS["internal_txn"])
    out = os.path.join(tempfile.mkdtemp(prefix="pq-"), "t")
    write_parquet(raw, out)
    write_parquet(raw.limit(3), out)
    assert spark.read.parquet(out).count() == 3


def _plans(spark, data_dir):
    from ledgerlens.sources.raw import read_conformed
    from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, INTERNAL, WITHDRAWAL
    transfers = conformed_with_axes(spark, data_dir, TRANSFER)
    return {
        "transfer": tp.transfer_features(read_conformed(spark, data_dir, TRANSFER)),
        "bill_payment": bill.bill_features(conformed_with_axes(spark, data_dir, BILL_PAYMENT),
                                           listed_products(spark, data_dir)),
        "cash_withdrawal": withdrawal.withdrawal_features(conformed_with_axes(spark, data_dir, WITHDRAWAL),
                                                          transfers),
        "account_activity": activity.activity_features(conformed_with_axes(spark, data_dir, ACTIVITY)),
        "internal_txn": internal.internal_features(conformed_with_axes(spark, data_dir, INTERNAL)),
    }


def test_feature_plans_have_no_unsafe_operators(spark, sf0001):
    for name, df in _plans(spark, sf0001).items():
        plan = df._jdf.queryExecution().executedPlan().toString()
        for op in UNSAFE:
            assert op not in plan, (name, op)


def test_scans_read_only_needed_columns(spark, sf0001):
    plan = tp.transfer_counts(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.split("\n") if "FileScan" in line][0]
    assert "ReadSchema: struct<id:bigint,account_id:string,transaction_date:string>" in scan


def test_features_do_not_depend_on_partitioning(spark, sf0001):
    from ledgerlens.sources.raw import read_conformed
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = tp.transfer_features(read_conformed(spark, sf0001, TRANSFER).repartition(5)).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = tp.transfer_features(read_conformed(spark, sf0001, TRANSFER).repartition(2)).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_frames_match(a, b, ["id"])


def test_trailing_windows_shuffle_by_key_and_day(spark, sf0001):
    """No shuffle of event rows by the account alone: a hot account is split by day."""
    import re
    for query in (tp.transfer_counts, tp.transfer_flow, tp.fan_out, tp.small_amounts):
        plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
        keyed = [k for k in keys if "account_id" in k]
        assert keyed, plan
        assert all("_b#" in k or "_day#" in k for k in keyed), keyed
