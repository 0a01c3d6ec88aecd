"""Features are costly: jobs read only what they need for them and compute them once."""

import pytest

from ledgerlens.domains import TRANSFER
from ledgerlens.mining import matrix as mx
from ledgerlens.plans import model_prep, monitoring
from ledgerlens.plans import transfer as tp
from ledgerlens.sources.raw import read_conformed, table_path
from tests.helpers import assert_frames_match


def counted(df, passes):
    """``df``, with its rows added to ``passes`` each time they are computed."""
    def count(batches):
        for batch in batches:
            passes.add(batch.num_rows)
            yield batch
    return df.mapInArrow(count, df.schema)


@pytest.mark.parametrize("query", [model_prep.standardize_features, model_prep.feature_correlation, model_prep.prune_correlated])
def test_the_model_matrix_is_computed_once(spark, monkeypatch, query):
    passes = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame([(i, float(i), float(i % 7)) for i in range(50)], "id long, a double, b double")
    monkeypatch.setattr(mx, "transfer_matrix", lambda *_: counted(rows, passes))
    monkeypatch.setattr(model_prep, "_columns", lambda *_: ["a", "b"])
    query(spark, "").collect()
    assert passes.value == 50


def test_drift_computes_the_features_once(spark, monkeypatch):
    passes = spark.sparkContext.accumulator(0)
    rows = spark.range(60).selectExpr("id", "timestamp_ntz'2024-01-30 00:00:00' + make_dt_interval(id) as t", "id % 9 as a")
    monkeypatch.setattr(monitoring, "TIME_COLUMN", {"transfer": "t"})
    monkeypatch.setattr(monitoring, "domain_features", lambda *_: counted(rows, passes))
    monkeypatch.setattr(monitoring, "read_table", lambda *_: None)
    monkeypatch.setattr(mx, "model_features", lambda *_: ["a"])
    assert len(monitoring.feature_drift(spark, "").collect()) == 3
    assert passes.value == 60


def test_event_features_leave_other_columns_alone(spark, sf0001):
    lean = tp.event_features(read_conformed(spark, sf0001, TRANSFER))
    raw = spark.read.parquet(table_path(sf0001, TRANSFER.name))
    unread = raw.drop("terminal_id", "ip").selectExpr("*", "raise_error('read') as terminal_id", "raise_error('read') as ip")
    from ledgerlens.sources.raw import conform
    again = tp.event_features(conform(unread, TRANSFER))
    want = tp.transfer_features(read_conformed(spark, sf0001, TRANSFER)).select(lean.columns).toPandas()
    assert_frames_match(lean.toPandas(), want, ["id"])
    assert again.count() == len(want)
