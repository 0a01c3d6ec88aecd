"""Quality reports, extracts, rules and model preparation against SQL."""

import math

import pytest

from ledgerlens.plans import checks_sql as S
from ledgerlens.plans import legacy, model_prep, quality, rules
from tests.helpers import assert_matches_sql

CASES = [
    (quality.time_quality_report, S.TIME_QUALITY_REPORT_SQL, ["table_name"]),
    (legacy.extract_transfer_lookback, S.EXTRACT_TRANSFER_LOOKBACK_SQL, ["id"]),
    (legacy.ingest_foreign_transfers, S.INGEST_FOREIGN_TRANSFERS_SQL, ["id"]),
    (legacy.ingest_transfer_fan, S.INGEST_TRANSFER_FAN_SQL, ["id"]),
    (model_prep.dedupe_events, S.DEDUPE_EVENTS_SQL, ["id"]),
    (quality.mining_status, S.MINING_STATUS_SQL, ["domain", "segment"]),
    (rules.rule_conditions, S.RULE_CONDITIONS_SQL, ["domain", "version", "rule_index", "position"]),
    (rules.apply_rules, S.APPLY_RULES_SQL, ["domain", "version", "rule_index", "id"]),
    (rules.rule_hit_summary, S.RULE_HIT_SUMMARY_SQL, ["domain", "version", "rule_index", "day"]),
    (model_prep.transfer_model_matrix, S.TRANSFER_MODEL_MATRIX_SQL, ["id"]),
    (model_prep.feature_scaling, S.FEATURE_SCALING_SQL, ["feature"]),
    (model_prep.standardize_features, S.STANDARDIZE_FEATURES_SQL, ["id"]),
    (model_prep.feature_correlation, S.FEATURE_CORRELATION_SQL, ["feature_a", "feature_b"]),
    (model_prep.prune_correlated, S.PRUNE_CORRELATED_SQL, ["feature"]),
    (model_prep.balance_closeness, S.BALANCE_CLOSENESS_SQL, ["id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[q.__name__ for q, _, _ in CASES])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_matches_sql(spark, request, scale, query, sql, key):
    data_dir = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, data_dir), data_dir, sql, key, rtol=1e-7, atol=1e-7)


def test_quantiles_within_rank_bound(spark, sf001):
    import numpy as np
    q = model_prep.approx_feature_quantiles(spark, sf001).toPandas()
    m = model_prep.transfer_model_matrix(spark, sf001).toPandas()
    assert len(q) == 189
    n = len(m)
    for feature, grp in q.groupby("feature"):
        col = np.sort(m[feature].to_numpy())
        assert (np.diff(grp.sort_values("q")["value"].to_numpy()) >= 0).all()
        for _, row in grp.iterrows():
            lo = np.searchsorted(col, row["value"], "left")
            hi = np.searchsorted(col, row["value"], "right")
            target = row["q"] * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (feature, row["q"])


def test_holdout_split_is_reproducible(spark, sf001):
    a = model_prep.holdout_split(spark, sf001, seed=7).toPandas().set_index("id")["split"]
    b = model_prep.holdout_split(spark, sf001, seed=7).toPandas().set_index("id")["split"]
    assert a.sort_index().equals(b.sort_index())
    n = len(a)
    share = (a == "test").mean()
    assert abs(share - 0.2) <= 3 * math.sqrt(0.16 / n)
