"""End-to-end rule mining for one event domain (or activity segment).

size check -> model matrix (checkpointed) -> z-scores -> anomaly scores ->
k-means on the anomalies -> per-cluster training sets with a hold-out part,
stratified folds and balancing weights -> histogram trees (tuned by
cross-validation when there are several clusters) -> evaluation -> threshold
rules -> rule document.  Rows never leave Spark; the Spark driver handles
only statistics, histograms, centroids and tree nodes.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, functions as F

from ledgerlens.mining import balance, cluster, trees
from ledgerlens.mining.detect import detect
from ledgerlens.mining.matrix import column_stats, correlations, kept_features, model_matrix, standardize

MIN_ROWS = 100
MIN_ANOMALIES = 10
STUMP = (1, 3, 3)  # depth, min_leaf, min_split for a single cluster


@dataclass
class Mined:
    domain: str
    segment: str
    status: str
    n_rows: int
    n_anomalies: int = 0
    clusters: int = 0
    silhouette: float | None = None
    trees: dict = field(default_factory=dict)
    params: dict = field(default_factory=dict)
    cv: list = field(default_factory=list)
    rules: list = field(default_factory=list)
    columns: list = field(default_factory=list)
    curve: list = field(default_factory=list)
    evaluation: DataFrame | None = None
    training: DataFrame | None = None
    scored: DataFrame | None = None
    matrix: DataFrame | None = None
    labelled: DataFrame | None = None
    seed: int = 42


def readiness(n_rows: int, share: float, total: int | None = None) -> str:
    if n_rows == 0:
        return "empty"
    if (total if total is not None else n_rows) < MIN_ROWS or share * n_rows < MIN_ANOMALIES:
        return "insufficient"
    return "ready"


def model_rows(features: DataFrame, columns: list[str], time_col: str) -> DataFrame:
    """The columns modelling reads, checkpointed once, so features are computed a single time."""
    return features.select("id", "account_id", time_col, *columns).checkpoint(eager=True)


def prepare_matrix(features: DataFrame, columns: list[str], time_col: str) -> DataFrame:
    """The model matrix, checkpointed to the shared working folder (it is scanned many times)."""
    return model_matrix(features, columns, time_col).checkpoint(eager=True)


def score(matrix: DataFrame, columns: list[str], model: str, share: float, seed: int):
    stats = column_stats(matrix, columns)
    z = standardize(matrix, stats)
    return z, detect(z, columns, model, share, seed), stats


def _with_shared(hists: dict, nodes: dict[int, list[int]]) -> dict:
    """The histograms of each cluster's ``nodes``, the shared normal rows' counts added."""
    out = {}
    for c, wanted in nodes.items():
        for nd in wanted:
            found = [hists[key] for key in ((c, nd), (balance.SHARED, nd)) if key in hists]
            if found:
                out[c, nd] = tuple(sum(part) for part in zip(*found))
    return out


def fit_trees(train: DataFrame, columns: list[str], clusters: list[int], seed: int):
    """Grow one tree per cluster; tune on folds when there are several clusters."""
    fitting = train.where(F.col("part") == "train")
    thresholds = trees.candidate_thresholds(fitting, columns)
    roots = _with_shared(trees.histograms(fitting, columns, thresholds), {c: [0] for c in clusters})
    single = len(clusters) == 1
    combos = [STUMP] if single else trees.grid()
    # Root splits every fit can choose, then one pass for the rows on each side.
    wanted: dict[int, set] = {}
    for c in clusters:
        if (c, 0) not in roots:
            continue
        for depth, leaf, split in combos:
            if depth < 2:
                continue
            for fold in [None, *range(trees.FOLDS)]:
                s = trees.root_split(roots[(c, 0)], thresholds, leaf, split, fold)
                if s is not None:
                    wanted.setdefault(c, set()).add(s)
    children: dict[int, dict] = {}
    if wanted:
        # Shared normal rows are counted beside the root splits of every cluster.
        splits = wanted | {balance.SHARED: set().union(*wanted.values())}
        nodes = {c: {trees.side_node(f, b, side): (f, b, side) for f, b in own for side in (0, 1)} for c, own in wanted.items()}
        for (c, node), h in _with_shared(trees.histograms(fitting, columns, thresholds, splits), nodes).items():
            children.setdefault(c, {})[nodes[c][node]] = h
    fitted, params, cv = {}, {}, []
    for c in clusters:
        if (c, 0) not in roots:
            continue
        root_hist, kids = roots[(c, 0)], children.get(c, {})
        if single:
            best = STUMP
        else:
            scores = []
            for depth, leaf, split in combos:
                f1s = [trees.f1_anomaly(trees.held_out_counts(
                    trees.grow(root_hist, kids, thresholds, depth, leaf, split, fold), root_hist, kids, fold))
                    for fold in range(trees.FOLDS)]
                scores.append(((depth, leaf, split), float(np.mean(f1s)), float(np.std(f1s))))
            top = max(s[1] for s in scores)
            best = next(s[0] for s in scores if s[1] == top)
            cv += [(c, d, lf, sp, m, sd, (d, lf, sp) == best) for (d, lf, sp), m, sd in scores]
        depth, leaf, split = best
        fitted[c] = trees.grow(root_hist, kids, thresholds, depth, leaf, split, None)
        params[c] = {"max_depth": depth, "min_samples_leaf": leaf, "min_samples_split": split}
    trees.refine_midpoints(fitting, fitted, columns)
    return fitted, params, cv


def evaluate(train: DataFrame, fitted: dict, columns: list[str]) -> DataFrame:
    """Per cluster: test F1, precision and recall of both classes; train and test accuracy."""
    pred = None
    for c, tree in fitted.items():
        e = trees.predict_expr(tree, columns)
        pred = F.when(F.col("cluster") == c, e) if pred is None else pred.when(F.col("cluster") == c, e)
    ids = F.array(*[F.lit(int(c)) for c in fitted])
    target = F.when(F.col("cluster") == balance.SHARED, ids).otherwise(F.array(F.col("cluster")))
    scored = (train.withColumn("cluster", F.explode(target)).where(F.col("cluster").isin(list(fitted)))
                   .withColumn("_p", pred))

    def cnt(cond):
        return F.count(F.when(cond, 1))

    test, tr = F.col("part") == "test", F.col("part") == "train"
    y, p = F.col("label"), F.col("_p")
    g = scored.groupBy("cluster").agg(
        cnt(test & (y == 1) & (p == 1)).alias("tp"), cnt(test & (y == 0) & (p == 1)).alias("fp"),
        cnt(test & (y == 1) & (p == 0)).alias("fn"), cnt(test & (y == 0) & (p == 0)).alias("tn"),
        cnt(tr & (y == p)).alias("train_ok"), cnt(tr).alias("train_n"))
    div = F.try_divide
    prec1, rec1 = div(F.col("tp"), F.col("tp") + F.col("fp")), div(F.col("tp"), F.col("tp") + F.col("fn"))
    prec0, rec0 = div(F.col("tn"), F.col("tn") + F.col("fn")), div(F.col("tn"), F.col("tn") + F.col("fp"))
    return g.select(
        "cluster",
        prec1.alias("precision_anomaly"), rec1.alias("recall_anomaly"),
        div(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).alias("f1_anomaly"),
        prec0.alias("precision_normal"), rec0.alias("recall_normal"),
        div(2 * F.col("tn"), 2 * F.col("tn") + F.col("fn") + F.col("fp")).alias("f1_normal"),
        div(F.col("train_ok"), F.col("train_n")).alias("train_accuracy"),
        div(F.col("tp") + F.col("tn"), F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")).alias("test_accuracy"))


def rules_of(fitted: dict, columns: list[str]) -> list[tuple]:
    """(cluster, rule_index, position, feature, condition, threshold, support), by cluster then support."""
    out = []
    for c in sorted(fitted):
        paths = sorted(trees.rule_paths(fitted[c], columns), key=lambda p: -p[1])
        for r, (conds, support) in enumerate(paths):
            for pos, (feat, op, thr) in enumerate(conds):
                out.append((int(c), r, pos, feat, op, float(thr), int(support)))
    return out


def find_anomalies(features: DataFrame, columns: list[str], time_col: str, domain: str, segment: str = "all",
                   model: str = "iso", share: float = 0.10, seed: int = 42, total_rows: int | None = None,
                   select: bool = False) -> Mined:
    """The first stage of ``mine``: size check, model matrix and anomaly scores."""
    rows = model_rows(features, columns, time_col)
    n = rows.count()
    status = readiness(n, share, total_rows)
    result = Mined(domain, segment, status, n, columns=list(columns), seed=seed)
    if status != "ready":
        return result
    matrix = prepare_matrix(rows, columns, time_col)
    if select:
        kept = kept_features(correlations(matrix, columns), columns)
        matrix = matrix.drop(*(c for c in columns if c not in kept))
        result.columns = columns = kept
    _, result.scored, _ = score(matrix, columns, model, share, seed)
    result.matrix = matrix
    result.n_anomalies = _anomalies(result).count()
    if result.n_anomalies < MIN_ANOMALIES:
        result.status = "no anomalies"
    return result


def _anomalies(mined: Mined) -> DataFrame:
    return mined.scored.where(F.col("outlier_status") == -1).select("id", *mined.columns)


def count_clusters(mined: Mined) -> None:
    """The second stage: the number of anomaly clusters.  Done once; nothing to do without anomalies."""
    if mined.status == "ready" and not mined.clusters:
        mined.clusters, mined.curve = cluster.choose_k(_anomalies(mined), mined.columns, mined.seed, mined.n_anomalies)


def label_anomalies(mined: Mined) -> None:
    """The third stage: every anomaly's cluster, and how well the clusters are apart."""
    count_clusters(mined)
    if mined.status == "ready" and mined.labelled is None:
        mined.labelled = cluster.cluster_outliers(_anomalies(mined), mined.columns, mined.clusters, mined.seed)
        mined.silhouette = cluster.silhouette(mined.labelled, mined.columns) if mined.clusters > 1 else None


def build_training(mined: Mined) -> None:
    """The fourth stage: training rows of all clusters with hold-out part, fold and weight."""
    label_anomalies(mined)
    if mined.status != "ready" or mined.training is not None:
        return
    flags = mined.scored.select("id", "outlier_status").join(mined.labelled.select("id", "label"), "id", "left")
    train = balance.training_sets(mined.matrix.join(flags, "id"))
    train = balance.holdout(train, mined.seed)
    train = balance.stratified_folds(train, ["cluster", "label"], trees.FOLDS, mined.seed)
    counts = balance.class_counts(train.where(F.col("part") == "train"))
    mined.training = balance.balance_weights(train, counts).checkpoint(eager=True)


def learn_rules(mined: Mined) -> None:
    """The last stage: one tree per cluster, its evaluation and its rules."""
    build_training(mined)
    if mined.status != "ready" or mined.trees:
        return
    mined.trees, mined.params, mined.cv = fit_trees(mined.training, mined.columns, list(range(mined.clusters)), mined.seed)
    mined.evaluation = evaluate(mined.training, mined.trees, mined.columns)
    mined.rules = rules_of(mined.trees, mined.columns)


def mine(*args, **kwargs) -> Mined:
    """Mine one segment's rules, all stages; takes what ``find_anomalies`` takes.

    ``select`` first leaves out features that correlate strongly with an earlier one.
    """
    mined = find_anomalies(*args, **kwargs)
    learn_rules(mined)
    return mined


RULE_SCHEMA = ("cluster int, rule_index int, position int, feature string, condition string, "
               "threshold double, support long")


def rule_table(spark, mined: Mined) -> DataFrame:
    return spark.createDataFrame(mined.rules, RULE_SCHEMA)


def rule_document(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row with the rule document: a JSON list of rules, each a list of conditions."""
    cat = catalog.select("feature", "source_id", F.col("rule_type").alias("type"), "window_unit", "window_value",
                         F.parse_json("filter_json").alias("filter"))
    conds = rules.join(cat, "feature", "left").select(
        "cluster", "rule_index", "position",
        F.to_json(F.struct(F.struct(
            "source_id", "type",
            F.struct(F.col("window_unit").alias("unit"), F.col("window_value").alias("value")).alias(
                "params_timeseries"),
            F.struct(F.col("threshold").alias("value"), "condition").alias("params_check"),
            "filter").alias("feature"))).alias("c"))
    per_rule = conds.groupBy("cluster", "rule_index").agg(
        F.concat(F.lit("["), F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "c"))),
                                                      lambda x: x["c"]), ","), F.lit("]")).alias("r"))
    doc = per_rule.agg(F.concat(F.lit("["), F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("cluster", "rule_index", "r"))), lambda x: x["r"]), ","),
        F.lit("]")).alias("rule_doc"))
    return doc.select(F.coalesce("rule_doc", F.lit("[]")).alias("rule_doc"))


def status_document(status: str) -> str:
    return "{}" if status == "ready" else json.dumps({"status": status})
