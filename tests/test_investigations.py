"""Investigators' reports against SQL, and on small made-up hits."""

import datetime
import os

import pytest

from ledgerlens.plans import investigations as I
from ledgerlens.plans import investigations_sql as S
from ledgerlens.plans.rules import apply_rules, rule_hit_summary
from tests.helpers import assert_matches_sql

CASES = [(I.pass_through_money, S.PASS_THROUGH_MONEY_SQL, ["id"]),
         (I.corrected_transfers, S.CORRECTED_TRANSFERS_SQL, ["transaction_id_orig"]),
         (I.takeover_payments, S.TAKEOVER_PAYMENTS_SQL, ["domain", "id"]),
         (I.collection_episodes, S.COLLECTION_EPISODES_SQL, ["domain", "receiver", "start_time"])]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, key)


def test_version_impact_matches_sql(spark, sf0001):
    assert_matches_sql(I.rule_version_impact(spark, sf0001), sf0001, S.RULE_VERSION_IMPACT_SQL, ["domain", "version"])


def test_money_counts_from_arrival_to_the_full_hour(spark):
    day = 20_000 * 86_400
    schema = "account_id string, transaction_amount double, _sec long, _day long"

    def frame(rows):
        return spark.createDataFrame([(a, x, None if t is None else day + t, 20_000) for a, x, t in rows], schema)

    arrivals = frame([("a", 100.0, 36_000), ("a", 1.0, 36_000), ("b", 5.0, 36_000), ("c", 7.0, -60)])
    out = frame([("a", 60.0, 39_600), ("a", 9.0, 35_999), ("a", None, 36_000), ("0b", 4.0, 36_000), (None, 3.0, 36_000),
                 ("c", 2.0, -60), ("c", 2.5, 3540), ("c", 8.0, 3541), ("c", 8.0, None)])
    sent = frame([("a", 30.0, 39_601)])
    got = {tuple(r) for r in I.outflow_after(arrivals, {"withdrawn": out, "sent": sent})
           .select("account_id", "transaction_amount", "withdrawn", "sent").collect()}
    assert got == {("a", 100.0, 60.0, 0.0), ("a", 1.0, 60.0, 0.0), ("b", 5.0, 0.0, 0.0), ("c", 7.0, 4.5, 0.0)}


HITS = "domain string, version int, rule_index int, id long, account_id string, event_time timestamp_ntz"


def test_cases_count_events_once(spark):
    t = datetime.datetime(2024, 5, 1, 10)
    hits = [("transfer", 2, 0, 1, "01", t), ("transfer", 2, 1, 1, "01", t), ("transfer", 2, 1, 2, "01", None),
            ("bill_payment", 1, 0, 1, "01", t.replace(hour=9)), ("transfer", 2, 0, 7, "1", None), ("transfer", 2, 0, 8, None, t)]
    got = {r["account_id"]: tuple(r)[1:] for r in I.alert_cases(spark.createDataFrame(hits, HITS)).collect()}
    assert got == {"01": (2, 3, 3, t.replace(hour=9), t), "1": (1, 1, 1, None, None)}


def test_versions_compare_with_the_next_lower_one(spark):
    hits = [("d", 1, 0, i, None, None) for i in (1, 2, 3)] + [("d", 5, r, i, None, None) for i in (3, 4) for r in (0, 1)]
    versions = [("d", 1, None), ("d", 5, 1), ("d", 9, 5), ("e", 2, None), ("e", 3, 2)]
    got = I.version_changes(spark.createDataFrame(hits, HITS), spark.createDataFrame(versions, "of string, new int, old int"))
    assert {tuple(r) for r in got.collect()} == {("d", 5, 1, 1, 2, 1), ("d", 9, 5, 0, 2, 0), ("e", 3, 2, 0, 0, 0)}


def test_without_documents_no_rule_fires(spark, sf0001, tmp_path):
    for name in os.listdir(sf0001):
        if name != "rule_docs.parquet":
            os.symlink(os.path.join(sf0001, name), tmp_path / name)
    spark.read.parquet(os.path.join(sf0001, "rule_docs.parquet")).limit(0).write.parquet(str(tmp_path / "rule_docs.parquet"))
    for query in (apply_rules, rule_hit_summary, I.account_alert_cases, I.rule_version_impact):
        assert query(spark, str(tmp_path)).count() == 0


def payments(spark, rows):
    """Made-up payments: (id, account, receiver, seconds after midnight, amount)."""
    start = datetime.datetime(2024, 10, 4)
    day = (start - datetime.datetime(1970, 1, 1)).days
    return spark.createDataFrame(
        [("transfer", i, a, r, start + datetime.timedelta(seconds=t), x, day * 86_400 + t, day + t // 86_400)
         for i, a, r, t, x in rows],
        "domain string, id long, account_id string, receiver string, transaction_date timestamp_ntz, "
        "transaction_amount double, _sec long, _day long")


def test_takeover_needs_a_new_receiver_and_a_change_within_a_day(spark):
    paid = payments(spark, [(1, "a", "x", 90_000, 5.0), (2, "a", "x", 90_000, None), (3, "a", "x", 90_001, 5.0),
                            (4, "a", "y", 90_001, 5.0), (5, "b", "x", 90_000, 5.0), (6, None, "x", 90_000, 5.0)])
    changes = payments(spark, [(0, "a", None, t, None) for t in (3599, 3600, 3600, 90_002)] + [(0, None, None, 90_000, None)])
    got = I.first_payments_after(paid, changes.select("account_id", "_sec", "_day")).select("id", "changes", "changed_at")
    assert sorted(map(tuple, got.collect())) == [(i, 2, datetime.datetime(2024, 10, 4, 1)) for i in (1, 2)]


def test_episodes_end_after_more_than_an_hour(spark):
    paid = payments(spark, [(1, "a", "x", 0, 5.0), (2, "b", "x", 3600, None), (3, "a", "x", 7200, 1.0),
                            (4, "c", "x", 10_801, 5.0), (5, None, "x", 10_801, 5.0),
                            (6, "a", "y", 0, None), (7, "b", "y", 0, None)])
    got = I.episodes(paid).select("receiver", "payments", "senders", "amount").collect()
    assert sorted(map(tuple, got)) == [("x", 3, 2, 6.0), ("y", 2, 2, 0.0)]
