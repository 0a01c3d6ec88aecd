"""Trailing windows against a plain search, on made-up events with ties, gaps and NULLs."""

import random

import pytest

from ledgerlens.functions.time import DAY, HOUR
from ledgerlens.operators import Trailing, trailing
from ledgerlens.operators.axes import NULL_DAY

SCHEMA = "id long, key string, value string, amount double, chosen boolean, _sec long, _day long"
WINDOWS = (0, 30, HOUR, DAY)


def events(seed: int = 2) -> list[tuple]:
    rng, rows = random.Random(seed), []
    # Around a midnight, at the ends of slots of six hours, and on days before 1970.
    starts = [20_000 * DAY, 20_000 * DAY + 6 * HOUR, 20_001 * DAY, -3 * DAY]
    for i in range(700):
        sec = rng.choice(starts) + rng.choice([0, 1, 29, 30, 31, HOUR, HOUR + 1, -1, -30, -HOUR, rng.randrange(-DAY, DAY)])
        sec = None if rng.random() < 0.03 else sec
        amount = rng.choice([None, 0.1, 0.7, 5e10, 1234.56, -3.25, 0.0])
        rows.append((i, rng.choice(["a", "a", "b", None]), rng.choice(["x", "y", "z", None]), amount,
                     rng.choice([True, False, None]), sec, NULL_DAY if sec is None else sec // DAY))
    return rows


def specs(windows) -> list[Trailing]:
    return [s for w in windows for s in (
        Trailing(f"n{w}", w), Trailing(f"c{w}", w, where="chosen"), Trailing(f"s{w}", w, "sum", "amount"),
        Trailing(f"o{w}", w, "sum", "amount", "chosen"), Trailing(f"d{w}", w, "distinct", "value"),
        Trailing(f"e{w}", w, "distinct", "value", "chosen"))]


@pytest.mark.parametrize("windows", [WINDOWS, WINDOWS[:3]])
def test_windows_hold_what_a_search_finds(spark, windows):
    rows = events()
    got = trailing(spark.createDataFrame(rows, SCHEMA), "key", specs(windows)).collect()
    assert sorted(r["id"] for r in got) == list(range(len(rows)))
    for r in got:
        _, key, value, amount, chosen, sec, day = rows[r["id"]]
        assert (r["key"], r["value"], r["amount"], r["chosen"], r["_sec"], r["_day"]) == (key, value, amount, chosen, sec, day)
        for w in windows:
            seen = [o for o in rows if None not in (key, sec, o[5]) and o[1] == key and sec - w <= o[5] <= sec]
            picked = [o for o in seen if o[4]]
            assert (r[f"n{w}"], r[f"c{w}"]) == (len(seen), len(picked))
            assert r[f"d{w}"] == len({o[2] for o in seen} - {None})
            assert r[f"e{w}"] == len({o[2] for o in picked} - {None})
            for name, held in ((f"s{w}", seen), (f"o{w}", picked)):
                amounts = [o[3] for o in held if o[3] is not None]
                assert r[name] == (pytest.approx(sum(amounts), rel=1e-12, abs=1e-9) if amounts else None)


def test_unknown_aggregates_are_refused(spark):
    with pytest.raises(ValueError):
        trailing(spark.createDataFrame([], SCHEMA), "key", [Trailing("x", 1, "median", "amount")])


def test_more_windows_do_not_multiply_the_rows(spark):
    """Rows are repeated for the next time slot only, and tasks keep their number however small the shuffled rows are."""
    few, many = (trailing(spark.createDataFrame(events(), SCHEMA), "key", specs(w))._jdf.queryExecution().executedPlan().toString()
                 for w in (WINDOWS[:1], WINDOWS))
    assert few.count("Generate explode") == many.count("Generate explode") > 0
    assert "REPARTITION_BY_NUM" in many
