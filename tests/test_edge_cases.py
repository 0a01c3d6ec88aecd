"""Hand-worked edge cases for the feature operators, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.domains import BILL_PAYMENT, TRANSFER
from ledgerlens.functions.time import parse_event_time
from ledgerlens.mining import matrix as mx
from ledgerlens.mining.pipeline import readiness
from ledgerlens.operators import with_time_axes
from ledgerlens.plans import bill
from ledgerlens.plans import transfer as tp

T0 = dt.datetime(2024, 3, 5, 0, 0, 0)


def transfers(spark, rows):
    """Conformed transfer rows; unspecified columns are NULL."""
    cols = TRANSFER.columns
    data = []
    for i, r in enumerate(rows):
        r = {"id": i + 1, **r}
        data.append(tuple(r.get(c) for c in cols))
    return tp.prepare(spark.createDataFrame(data, TRANSFER.schema))


def by_id(df, col):
    return [r[col] for r in df.orderBy("id").collect()]


def at(seconds=0, **kw):
    return T0 + dt.timedelta(seconds=seconds, **kw)


def test_closed_window_counts_ties(spark):
    df = transfers(spark, [{"account_id": "A", "transaction_date": at(s)} for s in (0, 30, 30, 61)])
    assert by_id(tp.with_counts(df), "trx30s") == [1, 3, 3, 1]


def test_window_crosses_midnight(spark):
    late = dt.datetime(2024, 3, 5, 23, 59, 50)
    df = transfers(spark, [{"account_id": "A", "transaction_date": late},
                           {"account_id": "A", "transaction_date": late + dt.timedelta(seconds=20)}])
    out = tp.with_counts(df)
    assert by_id(out, "trx30s") == [1, 2]
    assert by_id(out, "trx1h") == [1, 2]


def test_distinct_destinations_ignore_null(spark):
    dests = ["A", None, "A", "B"]
    df = transfers(spark, [{"account_id": "X", "dest_account_id": d, "transaction_date": at(10 * i)}
                           for i, d in enumerate(dests)])
    assert by_id(tp.with_destinations(df), "dest1m") == [1, 1, 1, 2]


def test_null_account_rows(spark):
    df = transfers(spark, [{"transaction_date": at(0), "transaction_amount": 10.0, "account_lat": 1.0,
                            "account_lon": 1.0}] * 2)
    assert by_id(tp.with_counts(df), "trx30s") == [0, 0]
    flow = tp.with_flow(df)
    assert by_id(flow, "amtout5m") == [None, None] and by_id(flow, "inout5m") == [0.0, 0.0]
    assert by_id(tp.with_pooled_ratio(df, [30]), "amtratio30d") == [1.0, 1.0]
    assert by_id(tp.with_travel(df), "velocity") == [0.0, 0.0]


def test_flow_ratio(spark):
    df = transfers(spark, [
        {"account_id": "B", "dest_account_id": "A", "transaction_amount": 200.0, "transaction_date": at(0)},
        {"account_id": "A", "dest_account_id": "C", "transaction_amount": 50.0, "transaction_date": at(300)},
        {"account_id": "A", "dest_account_id": "C", "transaction_amount": 50.0, "transaction_date": at(301)}])
    assert by_id(tp.with_flow(df), "inout5m")[1:] == [0.25, 0.0]


def test_zero_inflow_gives_null_ratio(spark):
    df = transfers(spark, [
        {"account_id": "B", "dest_account_id": "A", "transaction_amount": 0.0, "transaction_date": at(0)},
        {"account_id": "A", "dest_account_id": "C", "transaction_amount": 50.0, "transaction_date": at(10)}])
    assert by_id(tp.with_flow(df), "inout5m")[1] is None


def test_pooled_mean_includes_later_rows(spark):
    df = transfers(spark, [{"account_id": "A", "transaction_amount": 100.0, "transaction_date": at(0)},
                           {"account_id": "A", "transaction_amount": 400.0, "transaction_date": at(days=1)}])
    out = tp.with_pooled_ratio(df, [30])
    assert by_id(out, "avgamt30d") == [200.0, 200.0]
    assert by_id(out, "amtratio30d") == [0.5, 2.0]


def test_pooled_mean_matches_brute_force_over_many_days(spark):
    import random
    rnd = random.Random(5)
    rows = [{"account_id": rnd.choice("AB"), "transaction_amount": float(rnd.randint(1, 9) * 100),
             "transaction_date": at(rnd.randint(0, 200 * 86400))} for _ in range(120)]
    rows.append({"account_id": "A", "transaction_amount": None, "transaction_date": at(5)})
    out = {r["id"]: r for r in tp.with_pooled_ratio(transfers(spark, rows), [30, 90]).collect()}
    for w in (30, 90):
        for acct in "AB":
            mine = [(i + 1, r) for i, r in enumerate(rows) if r["account_id"] == acct]
            vals = [b["transaction_amount"] for _, a in mine for _, b in mine
                    if a["transaction_date"] - dt.timedelta(days=w) <= b["transaction_date"] <= a["transaction_date"]
                    and b["transaction_amount"] is not None]
            want = sum(vals) / len(vals)
            assert out[mine[0][0]][f"avgamt{w}d"] == pytest.approx(want)


def test_conditional_rank_small_amounts(spark):
    amounts = [(5000.0, 1), (5001.0, 2), (10.0, 3), (20.0, 3), (30.0, 4)]
    df = transfers(spark, [{"account_id": "A", "transaction_amount": a, "transaction_date": at(hours=h)}
                           for a, h in amounts])
    assert by_id(tp.with_small_amounts(df), "trx_5k") == [1, 0, 2, 2, 4]


def test_hour_bands_use_24_hour_clock(spark):
    times = [at(hours=2, minutes=59, seconds=59), at(hours=3), at(hours=5), at(hours=12, minutes=30), at(hours=21)]
    out = tp.with_hours(transfers(spark, [{"account_id": "A", "transaction_date": t} for t in times]))
    assert by_id(out, "time_0_3") == [1, 0, 0, 0, 0]
    assert by_id(out, "time_0_5") == [1, 2, 0, 0, 0]
    assert by_id(out, "time_21_0") == [0, 0, 0, 0, 1]


def test_fan_out_is_text_order(spark):
    df = transfers(spark, [{"account_id": "A", "dest_account_id": d, "transaction_date": at(i)}
                           for i, d in enumerate(["9", "10", "9"])])
    assert by_id(tp.with_fan_out(df), "dest_acc") == [2, 1, 2]


def test_december_rank_pools_years(spark):
    dates = [dt.datetime(2022, 12, 5), dt.datetime(2023, 1, 5), dt.datetime(2023, 12, 5)]
    df = transfers(spark, [{"account_id": "A", "transaction_date": d} for d in dates])
    assert by_id(tp.with_december(df), "trx_dec") == [1, 0, 2]


def test_speed_and_sentinel(spark):
    df = transfers(spark, [
        {"account_id": "A", "account_lat": 0.0, "account_lon": 0.0, "transaction_date": at(0)},
        {"account_id": "A", "account_lat": 0.0, "account_lon": 1.0, "transaction_date": at(hours=1)},
        {"account_id": "A", "account_lat": 0.0, "account_lon": 2.0, "transaction_date": at(hours=1)}])
    assert by_id(tp.with_travel(df), "velocity") == [0.0, pytest.approx(111.1949), 10000.0]


def test_previous_event_crosses_days(spark):
    df = transfers(spark, [
        {"account_id": "A", "account_lat": 0.0, "account_lon": 0.0, "transaction_date": at(0)},
        {"account_id": "A", "account_lat": 0.0, "account_lon": 1.0, "transaction_date": at(days=3)}])
    out = tp.with_travel(df, speed=None)
    assert by_id(out, "hours") == [None, 72.0]
    assert by_id(out, "distance")[1] == pytest.approx(111.1949)


def test_bill_filter_order(spark):
    cols = BILL_PAYMENT.columns
    base = {"account_id": "A", "dest_phone_number": "0811", "transaction_amount": 10.0}
    rows = [{**base, "id": 1, "transaction_type_name": "Water Bill", "transaction_date": at(hours=1)},
            {**base, "id": 2, "transaction_type_name": "Wallet Topup Saku", "transaction_date": at(hours=2)}]
    df = spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], BILL_PAYMENT.schema)
    out = bill.bill_features(with_time_axes(df, "transaction_date"), ["Wallet Topup Saku"]).collect()
    assert len(out) == 1 and out[0]["timebp_0_5"] == 2 and out[0]["trxdest1d"] == 1


def test_correlation_chain_pruning(spark):
    nan = float("nan")
    corr = spark.createDataFrame([("a", "b", 0.85), ("a", "c", 0.5), ("a", "d", nan), ("b", "c", 0.85),
                                  ("b", "d", nan), ("c", "d", nan)], "feature_a string, feature_b string, r double")
    kept = {r["feature"]: r["kept"] for r in mx.prune(corr, ["a", "b", "c", "d"]).collect()}
    assert kept == {"a": True, "b": False, "c": False, "d": True}


def test_readiness_guards():
    assert readiness(0, 0.1) == "empty"
    assert readiness(99, 0.1) == "insufficient"
    assert readiness(100, 0.05) == "insufficient"
    assert readiness(100, 0.1) == "ready"


# Made-up event-time texts, several deliberately malformed, to exercise the parser.
@pytest.mark.parametrize("text,want", [
    ("2024-03-05 7:04:09", dt.datetime(2024, 3, 5, 7, 4, 9)),
    ("2024-03-05 12:30:00", dt.datetime(2024, 3, 5, 12, 30)),
    ("2024-03-05 07:04:09", dt.datetime(2024, 3, 5, 7, 4, 9)),
    ("2024-13-01 00:00:00", None), ("2024-02-30 10:00:00", None), ("0000-01-01 00:00:00", None),
    ("2024", None), ("", None), ("NULL", None), ("31/12/2024 10:15:00", None), ("2024-03-05 7:04:60", None),
    (" 2024-03-05 07:04:09", None), (None, None)])
def test_event_time_parsing(spark, text, want):
    got = spark.createDataFrame([(text,)], "s string").select(parse_event_time(F.col("s")).alias("t")).first()["t"]
    assert got == want


def test_hot_account_windows_match_brute_force(spark):
    """One account holds a third of the rows, with bursts around midnights; counts, distinct
    destinations and inflows must equal a brute-force count over the closed windows."""
    import random
    rnd = random.Random(11)
    rows = []
    for i in range(240):
        acct = "HOT" if i % 3 == 0 else rnd.choice(["B", "C", "D", "E"])
        day = rnd.randint(0, 5)
        sec = rnd.choice([rnd.randint(0, 86399), 86400 - rnd.randint(0, 120), rnd.randint(0, 120)])
        rows.append({"account_id": acct, "dest_account_id": rnd.choice(["HOT", "B", "X", None]),
                     "transaction_amount": float(rnd.randint(1, 5) * 100),
                     "transaction_date": T0 + dt.timedelta(days=day, seconds=sec)})
    df = transfers(spark, rows)
    counts = {r["id"]: r for r in tp.with_counts(df).collect()}
    dests = {r["id"]: r for r in tp.with_destinations(df).collect()}
    flows = {r["id"]: r for r in tp.with_flow(df).collect()}
    for i, a in enumerate(rows, start=1):
        t = a["transaction_date"]
        def window(w):
            return [b for b in rows if b["account_id"] == a["account_id"]
                    and t - dt.timedelta(seconds=w) <= b["transaction_date"] <= t]
        assert counts[i]["trx30s"] == len(window(30))
        assert counts[i]["trx1h"] == len(window(3600))
        assert dests[i]["dest1m"] == len({b["dest_account_id"] for b in window(60) if b["dest_account_id"]})
        inflow = [b["transaction_amount"] for b in rows if b["dest_account_id"] == a["account_id"]
                  and t - dt.timedelta(minutes=5) <= b["transaction_date"] <= t]
        assert flows[i]["amtin5m"] == pytest.approx(sum(inflow))
