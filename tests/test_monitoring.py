"""Feature drift, saved detectors and chi-square cut-offs."""

import datetime
import random

import numpy as np
import pytest

from ledgerlens.mining.drift import monthly_shift
from ledgerlens.mining.iforest import load_detector, score_with
from ledgerlens.mining.robust import RobustFit, chi_square_outliers
from ledgerlens.plans import monitoring as M

MONTHS = [datetime.date(2023, 11, 1), datetime.date(2023, 12, 1), datetime.date(2024, 1, 1), datetime.date(2024, 3, 1)]


def shift_of(a: list, b: list):
    a, b = [v for v in a if v is not None], [v for v in b if v is not None]
    if not a or not b:
        return None
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in {*a, *b})


def test_shift_equals_a_plain_search(spark):
    rng = random.Random(3)
    rows = [("d", f, m, rng.choice([None, rng.choice([0.0, 1.0, 2.0]), rng.gauss(MONTHS.index(m), 1)]))
            for f in ("x", "y") for m in MONTHS for _ in range(300)]
    rows += [("d", "z", m, v) for m, values in zip(MONTHS, ([1, 1, 2], [1, 2, 2], [None])) for v in
             [None if v is None else float(v) for v in values]]
    got = monthly_shift(spark.createDataFrame(rows, "domain string, feature string, month date, value double"),
                        ["domain", "feature"]).collect()
    held = {(f, m): [r[3] for r in rows if (r[1], r[2]) == (f, m)] for _, f, m, _ in rows}
    assert {(r["feature"], r["month"]) for r in got} == set(held)
    for r in got:
        values = held[r["feature"], r["month"]]
        known = [v for v in values if v is not None]
        before = (r["month"] - datetime.timedelta(days=1)).replace(day=1)
        assert (r["n_rows"], r["n_values"]) == (len(values), len(known))
        assert r["mean"] == (pytest.approx(np.mean(known)) if known else None)
        want = shift_of(held.get((r["feature"], before), []), values)
        assert r["shift"] == (None if want is None else pytest.approx(want))
    assert {r["month"]: r["shift"] for r in got if r["feature"] == "z"} == {
        MONTHS[0]: None, MONTHS[1]: pytest.approx(1 / 3), MONTHS[2]: None}


def test_drift_covers_every_modelled_feature(spark, sf0001):
    got = M.feature_drift(spark, sf0001).toPandas()
    assert not got.duplicated(["domain", "feature", "month"]).any()
    assert got["domain"].nunique() == 5
    assert got["shift"].dropna().between(0, 1).all() and got["shift"].notna().any()


def test_a_saved_detector_scores_rows_alike_on_their_own(spark, tmp_path):
    rng = np.random.default_rng(1)
    rows = [(i, *map(float, rng.normal(0, 1, 2))) for i in range(600)]
    matrix = spark.createDataFrame(rows, "id long, a double, b double")
    M.fit_detector(matrix, ["a", "b"], str(tmp_path / "saved"), 0.1)
    detector = load_detector(spark, str(tmp_path / "saved"))
    new = [(1, 0.0, 0.0), (2, 9.0, -9.0), (3, 0.0, 0.0), (4, 0.3, 0.1)]
    scored = {r["id"]: r for r in score_with(spark.createDataFrame(new, matrix.schema), *detector).collect()}
    assert scored[1]["anomaly_score"] == scored[3]["anomaly_score"] > 0 > scored[2]["anomaly_score"]
    assert [scored[i]["outlier_status"] for i in (1, 2, 3, 4)] == [1, -1, 1, 1]
    alone = score_with(spark.createDataFrame(new[3:], matrix.schema), *load_detector(spark, str(tmp_path / "saved"))).first()
    assert alone["anomaly_score"] == scored[4]["anomaly_score"]
    assert 45 <= score_with(matrix, *detector).where("outlier_status = -1").count() <= 60


def test_new_transfers_are_those_from_the_cutoff_on(spark, sf0001):
    got = M.score_new_transfers(spark, sf0001, datetime.date(2024, 6, 1)).toPandas()
    assert len(got) and got["transaction_date"].min() >= datetime.datetime(2024, 6, 1)
    assert ((got["anomaly_score"] < 0) == (got["outlier_status"] == -1)).all()


def test_chi_square_cutoff_does_not_depend_on_the_rows(spark):
    columns = [f"c{i}" for i in range(21)]
    rows = [(1, *[0.0] * 21), (2, 5.5, *[0.0] * 20), (3, 5.4, *[0.0] * 20)]
    fit = RobustFit(columns, np.zeros(21), np.eye(21), np.eye(21), 1, 3)
    got = {r["id"]: r for r in chi_square_outliers(spark.createDataFrame(rows, ["id", *columns]), columns, fit=fit).collect()}
    assert {round(r["cutoff"], 5) for r in got.values()} == {29.61509}
    assert [got[i]["outlier_status"] for i in (1, 2, 3)] == [1, -1, 1]
    assert got[2]["anomaly_score"] == pytest.approx(30.25)
