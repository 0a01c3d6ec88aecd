"""Mining components on rows built by the tests: planted anomalies, planted rules, exact helpers."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.mining import balance, cluster, pipeline, robust, stats, trees
from ledgerlens.mining.iforest import isolation_forest


def _frame(spark, x, cols):
    rows = [(i, *map(float, r)) for i, r in enumerate(x)]
    return spark.createDataFrame(rows, "id long, " + ", ".join(f"{c} double" for c in cols))


def test_chi2_quantiles():
    assert stats.chi2_ppf(0.5, 21) == pytest.approx(20.3372, abs=1e-3)
    assert stats.chi2_ppf(0.975, 21) == pytest.approx(35.4789, abs=1e-3)
    assert stats.chi2_ppf(0.95, 1) == pytest.approx(3.8415, abs=1e-3)


def test_average_path_length():
    assert stats.average_path_length(1) == 0.0
    assert stats.average_path_length(2) == 1.0
    assert stats.average_path_length(256) == pytest.approx(10.2448, abs=1e-3)


def test_knee_of_elbow_curve():
    xs = list(range(1, 10))
    ys = [100, 40, 20, 15, 12, 10, 9, 8, 7]
    assert stats.knee(xs, ys) in (2, 3)
    assert stats.knee([1, 2], [3, 1]) is None


def test_isolation_forest_flags_planted_points_under_any_partitioning(spark):
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(0, 1, (600, 3)), rng.normal(9, 0.3, (12, 3))])
    df = _frame(spark, x, ["a", "b", "c"])
    share = 12 / 612
    a = isolation_forest(df, ["a", "b", "c"], share, trees=50, seed=3).toPandas().set_index("id")
    b = isolation_forest(df.repartition(7), ["a", "b", "c"], share, trees=50, seed=3).toPandas().set_index("id")
    flagged = set(a.index[a["outlier_status"] == -1])
    assert set(range(600, 612)) <= flagged | set(a.sort_values("anomaly_score").index[:14])
    assert np.allclose(a.sort_index()["anomaly_score"], b.sort_index()["anomaly_score"])


def test_mcd_resists_contamination(spark):
    rng = np.random.default_rng(2)
    x = np.vstack([rng.normal(0, 1, (950, 2)), rng.normal(20, 1, (50, 2))])
    df = _frame(spark, x, ["a", "b"])
    fit = robust.fit_mcd(df, ["a", "b"], support=0.9)
    assert np.all(np.abs(fit.location) < 0.3)
    scored = robust.mahalanobis_outliers(df, ["a", "b"], 0.05, fit).toPandas()
    assert (scored[scored["id"] >= 950]["outlier_status"] == -1).all()


def test_squared_distance_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(0, 1, (50, 3))
    loc = np.array([0.1, -0.2, 0.3])
    prec = np.array([[2.0, 0.3, 0.0], [0.3, 1.0, -0.2], [0.0, -0.2, 0.5]])
    df = _frame(spark, x, ["a", "b", "c"])
    got = df.select("id", robust.squared_distance(["a", "b", "c"], loc, prec).alias("d")).toPandas()
    want = np.einsum("ij,jk,ik->i", x - loc, prec, x - loc)
    assert np.allclose(got.sort_values("id")["d"], want)


def _planted(spark):
    rows = [(i, 0, 0, 1.0, 1.0, 0) for i in range(900)] + [(900 + i, 1, 0, 9.0, 1.0, 0) for i in range(100)]
    df = spark.createDataFrame(rows, "id long, label int, cluster int, x double, weight double, fold int")
    return df.withColumn("part", F.lit("train"))


def test_planted_rule_is_recovered(spark):
    train = _planted(spark)
    fitted, params, cv = pipeline.fit_trees(train, ["x"], [0], seed=1)
    rules = pipeline.rules_of(fitted, ["x"])
    assert rules == [(0, 0, 0, "x", ">", 5.0, 100)]


def test_rule_document_round_trip(spark):
    rules = spark.createDataFrame([(0, 0, 0, "trx30s", ">", 2.5, 10), (0, 0, 1, "velocity", "<=", 3.0, 10),
                                   (1, 0, 0, "trx1h", ">", 6.5, 4)], pipeline.RULE_SCHEMA)
    catalog = spark.createDataFrame(
        [("trx30s", "timeseries_trx_cnt", "transfer:sender", "seconds", 30, '{"value": {"transaction_id": ["$transaction_id", "!="]}}'),
         ("trx1h", "timeseries_trx_cnt", "transfer:sender", "hours", 1, '{"value": {"transaction_id": ["$transaction_id", "!="]}}'),
         ("velocity", "velocity", "transfer:sender", "seconds", 0, '{"value": {"transaction_id": ["$transaction_id", "!="]}}')],
        "feature string, rule_type string, source_id string, window_unit string, window_value int, filter_json string")
    doc = json.loads(pipeline.rule_document(rules, catalog).first()["rule_doc"])
    assert len(doc) == 2 and len(doc[0]) == 2 and len(doc[1]) == 1
    first = doc[0][0]["feature"]
    assert first["type"] == "timeseries_trx_cnt" and first["params_timeseries"] == {"unit": "seconds", "value": 30}
    assert first["params_check"] == {"value": 2.5, "condition": ">"}
    assert first["filter"] == {"value": {"transaction_id": ["$transaction_id", "!="]}}
    assert doc[0][1]["feature"]["params_check"]["condition"] == "<="


def test_stratified_folds_are_balanced(spark):
    rows = [(i, i % 7 == 0) for i in range(700)]
    df = spark.createDataFrame(rows, "id long, odd boolean")
    folds = balance.stratified_folds(df, ["odd"], k=5).toPandas()
    counts = folds.groupby(["odd", "fold"]).size()
    for flag in (True, False):
        c = counts.loc[flag]
        assert c.max() - c.min() <= 1


def test_oversample_equalises_classes(spark):
    rows = [(i, 0, 0) for i in range(10)] + [(100 + i, 1, 0) for i in range(3)]
    df = spark.createDataFrame(rows, "id long, label int, cluster int")
    out = balance.oversample(df).toPandas()
    assert (out["label"] == 1).sum() == (out["label"] == 0).sum() == 10


def test_choose_k_small_set_is_one(spark):
    df = _frame(spark, np.zeros((50, 2)), ["a", "b"])
    assert cluster.choose_k(df, ["a", "b"])[0] == 1


def test_clustering_does_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(4)
    x = np.vstack([rng.normal(c, 0.5, (150, 2)) for c in (0, 5, 10)])
    df = _frame(spark, x, ["a", "b"])
    k1, curve1 = cluster.choose_k(df.repartition(3), ["a", "b"], seed=1)
    k2, curve2 = cluster.choose_k(df.repartition(11), ["a", "b"], seed=1)
    assert k1 == k2 and np.allclose([c[1] for c in curve1], [c[1] for c in curve2])
    a = cluster.cluster_outliers(df.repartition(3), ["a", "b"], 3, seed=1).toPandas().set_index("id")["label"]
    b = cluster.cluster_outliers(df.repartition(7), ["a", "b"], 3, seed=1).toPandas().set_index("id")["label"]
    assert a.sort_index().equals(b.sort_index())


def test_best_split_respects_min_leaf():
    n = np.zeros((1, 3, 2))
    w = np.zeros((1, 3, 2))
    n[0, 0, 0], n[0, 1, 1] = 5, 2
    w[...] = n
    assert trees.best_split(n, w, [np.array([1.0, 2.0])], min_leaf=1, min_split=2) == (0, 0)
    assert trees.best_split(n, w, [np.array([1.0, 2.0])], min_leaf=3, min_split=2) is None


def test_smote_balances_with_points_between_neighbours(spark):
    rng = np.random.default_rng(6)
    normal = [(i, 0, 0, float(v)) for i, v in enumerate(rng.normal(0, 1, 60))]
    anomalies = [(100 + i, 1, 0, float(v)) for i, v in enumerate([8.0, 8.5, 9.0, 9.5, 10.0, 10.0, 12.0])]
    df = spark.createDataFrame(normal + anomalies, "id long, label int, cluster int, x double")
    out = balance.smote(df, ["x"], seed=3).toPandas()
    assert (out["label"] == 1).sum() == (out["label"] == 0).sum() == 60
    synth = out[out["synthetic"]]
    assert len(synth) == 53
    assert synth["x"].between(8.0, 12.0).all()


def test_smote_makes_synthetic_rows_after_all_joins(spark):
    """Synthetic rows outnumber the anomalies by far, so they are not joined or shuffled once they exist."""
    rows = [(i, 0, 0, float(i % 7)) for i in range(5000)] + [(9000 + i, 1, 0, 20.0 + i) for i in range(4)]
    df = spark.createDataFrame(rows, "id long, label int, cluster int, x double")
    out = balance.smote(df, ["x"], seed=3)
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and plan.index("Generate explode") < plan.index("Join")
    made = out.where("synthetic").toPandas()
    assert made.groupby("id")["copy"].agg(["count", "min", "max", "nunique"]).values.tolist() == [[1249, 1, 1249, 1249]] * 4
    # Two neighbours each: an outer anomaly only has them on one side.
    assert made.loc[made["id"] == 9000, "x"].between(20.0, 22.0).all()
    assert made.loc[made["id"] == 9001, "x"].between(20.0, 22.0).all()


def test_standardize_round_trip(spark):
    from ledgerlens.mining.matrix import column_stats, standardize, unstandardize
    rng = np.random.default_rng(8)
    df = _frame(spark, np.column_stack([rng.normal(5, 2, 80), np.full(80, 3.0)]), ["a", "b"])
    stats = column_stats(df, ["a", "b"])
    assert stats["b"][1] == 1.0
    z = standardize(df, stats).toPandas()
    assert abs(z["a"].mean()) < 1e-9 and (z["b"] == 0).all()
    back = unstandardize(standardize(df, stats), stats).toPandas().sort_values("id")
    assert np.allclose(back["a"], df.toPandas().sort_values("id")["a"])


def test_rule_backtest_counts_match_rule_hits(spark, sf0001):
    from ledgerlens.plans.mining_queries import rule_backtest
    from ledgerlens.plans.rules import apply_rules
    got = rule_backtest(spark, sf0001).toPandas().set_index(["version", "rule_index"])
    want = (apply_rules(spark, sf0001).where("domain = 'transfer'").groupBy("version", "rule_index").count()
            .toPandas().set_index(["version", "rule_index"])["count"])
    assert got["hits"].to_dict() == want.to_dict()
    assert ((got["precision"] >= 0) & (got["precision"] <= 1)).all()


def test_clusters_of_few_rows_get_precise_rules(spark):
    # 6000 normal rows; one pattern of 300 rows in x, and one of 12 rows (0.2%) in y.
    rows = spark.range(6312).select(
        "id", F.when(F.col("id") < 6000, -1).when(F.col("id") < 6300, 0).otherwise(1).alias("cluster"),
        (F.col("id") >= 6000).cast("int").alias("label"), F.lit("train").alias("part"),
        (F.col("id") % 5).cast("int").alias("fold"),
        (F.pmod(F.hash("id"), F.lit(1000)) / 1000 + F.when(F.col("id").between(6000, 6299), 2).otherwise(0)).alias("x"),
        (F.pmod(F.hash("id", F.lit(1)), F.lit(1000)) / 1000 + F.when(F.col("id") >= 6300, 2).otherwise(0)).alias("y"))
    train = balance.balance_weights(rows).cache()
    fitted, _, _ = pipeline.fit_trees(train, ["x", "y"], [0, 1], seed=1)
    for cluster, tree in fitted.items():
        own = train.where(F.col("cluster").isin(-1, cluster))
        assert own.where(trees.predict_expr(tree, ["x", "y"]) != F.col("label")).count() == 0
    train.unpersist()


def test_both_sides_of_a_split_are_counted(spark):
    rng = np.random.default_rng(6)
    rows = [(int(c), int(f), int(c >= 0), float(w), float(x), float(y)) for c, f, w, x, y in zip(
        rng.integers(-1, 2, 500), rng.integers(0, 5, 500), rng.choice([1.0, 2.5], 500), rng.normal(size=500), rng.normal(size=500))]
    df = spark.createDataFrame(rows, "cluster int, fold int, label int, weight double, x double, y double").repartition(3)
    cuts = [np.array([-0.5, 0.5]), np.array([0.0])]
    got = trees.histograms(df, ["x", "y"], cuts, {0: {(0, 1)}, -1: {(0, 1), (1, 0)}})
    assert len(got) == 6
    for (cluster, node), (n, w) in got.items():
        f, b, side = next((f, b, s) for f, b in ((0, 1), (1, 0)) for s in (0, 1) if trees.side_node(f, b, s) == node)
        own = [r for r in rows if r[0] == cluster and (r[4 + f] > cuts[f][b]) == side]
        for i in range(2):
            want_n, want_w = np.zeros((5, 3, 2)), np.zeros((5, 3, 2))
            for r in own:
                at = r[1], sum(t < r[4 + i] for t in cuts[i]), r[2]
                want_n[at] += 1
                want_w[at] += r[3]
            assert np.array_equal(n[:, i], want_n) and np.allclose(w[:, i], want_w)


def test_cluster_count_needs_no_trees(spark, sf001, monkeypatch):
    from ledgerlens.plans import mining_queries

    def fail(*_):
        raise AssertionError("no tree is needed")

    monkeypatch.setattr(mining_queries, "_RUNS", {})
    monkeypatch.setattr(pipeline, "fit_trees", fail)
    assert mining_queries.choose_cluster_count(spark, sf001).where("chosen").count() == 1


def test_path_lengths_follow_every_tree():
    from ledgerlens.mining import iforest
    rng = np.random.default_rng(8)
    grown = [(t, *node) for t in range(5) for node in iforest._grow(rng.normal(size=(40, 3)).round(1), rng, 6)]
    forest = iforest._forest(iforest.pd.DataFrame(grown, columns=[c.split()[0] for c in iforest.NODE_SCHEMA.split(", ")]), 40, list("abc"))
    x = np.vstack([rng.normal(size=(30, 3)), [[np.nan, 0.0, 9.0]]])
    want = []
    for row in x:
        ends = []
        for t in range(5):
            node = 0
            while forest.feature[t, node] >= 0:
                below = row[forest.feature[t, node]] < forest.threshold[t, node]
                node = (forest.left if below else forest.right)[t, node]
            ends.append(forest.depth[t, node] + stats.average_path_length(forest.size[t, node]))
        want.append(np.mean(ends))
    assert np.allclose(iforest.path_lengths(forest, x), want, rtol=1e-12)


def test_cluster_fits_keep_their_decoded_vectors(spark, monkeypatch):
    """MLlib keeps decoded vectors only when its input is not cached itself."""
    levels, fit = [], cluster.KMeans.fit
    monkeypatch.setattr(cluster.KMeans, "fit", lambda self, df: levels.append(df.storageLevel.useMemory) or fit(self, df))
    rng = np.random.default_rng(4)
    curve = cluster.inertia_curve(_frame(spark, rng.normal(size=(300, 2)), ["a", "b"]), ["a", "b"], [1, 2, 3])
    assert levels == [False, False] and curve[0][1] > curve[1][1] > curve[2][1]
