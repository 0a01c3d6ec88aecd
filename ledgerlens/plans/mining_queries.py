"""Rule-mining queries over the feature tables.

Each function takes ``(spark, data_dir)``.  The per-step queries expose one
stage of the transfer mining chain; ``mine_*_rules`` run the whole chain for
a domain and ``export_rules`` writes the documents.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, INTERNAL, TRANSFER, WITHDRAWAL
from ledgerlens.mining import balance, cluster, pipeline, robust
from ledgerlens.mining.iforest import isolation_forest
from ledgerlens.mining.matrix import model_features
from ledgerlens.plans import activity as act
from ledgerlens.plans import bill, internal, withdrawal
from ledgerlens.plans.common import conformed_with_axes, listed_products
from ledgerlens.plans.transfer import FEATURE_COLUMNS, event_features
from ledgerlens.session import output_path
from ledgerlens.sources.raw import read_conformed, read_table

DEFAULT_SHARE = 0.10
DEFAULT_SEED = 42


def _catalog(spark, data_dir):
    return read_table(spark, data_dir, "feature_catalog")


def domain_features(spark: SparkSession, data_dir: str, domain: str) -> DataFrame:
    """id, account, event time and features of a domain's events, which its rules are mined from and run on."""
    if domain == "transfer":
        return event_features(read_conformed(spark, data_dir, TRANSFER))
    if domain == "bill_payment":
        return bill.bill_features(conformed_with_axes(spark, data_dir, BILL_PAYMENT), listed_products(spark, data_dir))
    if domain == "cash_withdrawal":
        return withdrawal.withdrawal_features(conformed_with_axes(spark, data_dir, WITHDRAWAL),
                                              conformed_with_axes(spark, data_dir, TRANSFER))
    if domain == "account_activity":
        return act.activity_features(conformed_with_axes(spark, data_dir, ACTIVITY))
    if domain == "internal_txn":
        return internal.internal_features(conformed_with_axes(spark, data_dir, INTERNAL))
    raise ValueError(f"unknown domain {domain!r}")


TIME_COLUMN = {"transfer": TRANSFER.time_col, "bill_payment": BILL_PAYMENT.time_col,
               "cash_withdrawal": WITHDRAWAL.time_col, "account_activity": ACTIVITY.time_col,
               "internal_txn": INTERNAL.time_col}


def _transfer_matrix(spark, data_dir):
    cols = model_features(_catalog(spark, data_dir), "transfer")
    feats = domain_features(spark, data_dir, "transfer")
    return pipeline.prepare_matrix(feats, cols, TRANSFER.time_col), cols


def _scored(spark, data_dir, model="iso", share=DEFAULT_SHARE):
    matrix, cols = _transfer_matrix(spark, data_dir)
    z, scored, stats = pipeline.score(matrix, cols, model, share, DEFAULT_SEED)
    return matrix, z, scored, cols


def isolation_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """100-tree isolation-forest score and flag (-1 anomalous) of every transfer model row."""
    matrix, cols = _transfer_matrix(spark, data_dir)
    z = pipeline.standardize(matrix, pipeline.column_stats(matrix, cols))
    return isolation_forest(z, cols, DEFAULT_SHARE, seed=DEFAULT_SEED).select("id", "anomaly_score", "outlier_status")


def robust_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust (MCD) location, covariance and pseudo-inverse of the standardized matrix."""
    matrix, cols = _transfer_matrix(spark, data_dir)
    z = pipeline.standardize(matrix, pipeline.column_stats(matrix, cols))
    return robust.fit_table(robust.fit_mcd(z, cols), spark)


def mahalanobis_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared robust distance and flag (-1 at or beyond the 1 - a quantile)."""
    _, _, scored, _ = _scored(spark, data_dir, "mcd")
    return scored.select("id", "anomaly_score", "outlier_status")


def consensus_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomalous only where both the forest and the robust distance agree."""
    _, _, scored, _ = _scored(spark, data_dir, "isomcd")
    return scored.select("id", "anomaly_score", "outlier_status")


def detect_outliers(spark: SparkSession, data_dir: str, model: str = "iso", share: float = DEFAULT_SHARE) -> DataFrame:
    """The flagged transfer rows of the chosen detector."""
    _, _, scored, cols = _scored(spark, data_dir, model, share)
    return scored.where(F.col("outlier_status") == -1).select("id", "anomaly_score", "outlier_status")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest importance of each modelled feature for the anomaly flag."""
    mined = _mined(spark, data_dir, stage=None)
    if mined.scored is not None:
        # Tree importances do not depend on feature scale, so the z-scores serve.
        return cluster.feature_importance(mined.scored, mined.columns, seed=DEFAULT_SEED)
    matrix, _, scored, cols = _scored(spark, data_dir)
    flags = matrix.join(scored.select("id", "outlier_status"), "id")
    return cluster.feature_importance(flags, cols, seed=DEFAULT_SEED)


def top_features(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The n most important modelled features, ties by name."""
    return cluster.top_features(feature_importance(spark, data_dir), n)


def _anomalies(spark, data_dir):
    matrix, z, scored, cols = _scored(spark, data_dir)
    return scored.where(F.col("outlier_status") == -1), scored, cols


def choose_cluster_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia curve of k-means on the anomalies and the chosen number of clusters."""
    mined = _mined(spark, data_dir, stage=pipeline.count_clusters)
    if mined.status == "ready":
        m, k, curve = mined.n_anomalies, mined.clusters, mined.curve
    else:
        anomalies, _, cols = _anomalies(spark, data_dir)
        m = anomalies.count()
        k, curve = cluster.choose_k(anomalies.select("id", *cols), cols, DEFAULT_SEED, m)
    rows = [(int(kk), float(v), kk == k) for kk, v in curve] or [(k, None, True)]
    if not any(r[2] for r in rows):
        rows.append((k, None, True))
    return spark.createDataFrame([(m, *r) for r in rows], "anomalies long, k int, inertia double, chosen boolean")


def _clustered(spark, data_dir):
    anomalies, scored, cols = _anomalies(spark, data_dir)
    m = anomalies.count()
    k, _ = cluster.choose_k(anomalies.select("id", *cols), cols, DEFAULT_SEED, m)
    return cluster.cluster_outliers(anomalies.select("id", *cols), cols, k, DEFAULT_SEED), scored, cols, k


def cluster_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means label of every anomaly; normal rows have no label."""
    labelled, scored, _, _ = _clustered(spark, data_dir)
    return scored.select("id", "outlier_status").join(labelled.select("id", "label"), "id", "left")


def outlier_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the anomaly clustering (NULL with one cluster)."""
    mined = _mined(spark, data_dir, stage=pipeline.label_anomalies)
    if mined.status == "ready":
        k, value = mined.clusters, mined.silhouette
    else:
        labelled, _, cols, k = _clustered(spark, data_dir)
        value = cluster.silhouette(labelled, cols) if k > 1 else None
    return spark.createDataFrame([(k, value, "squared_euclidean")], "clusters int, silhouette double, distance string")


# Mining runs begun in this application, by input folder and settings: the per-step queries
# expose stages of one run, so they share it, and take it only as far as they need.
_RUNS: dict = {}


def _mined(spark, data_dir, domain="transfer", model="iso", share=DEFAULT_SHARE, stage=pipeline.learn_rules,
           features=None):
    """The mining run of a domain, done at least up to ``stage`` (None: the anomaly scores).

    ``features`` is the domain's feature table where the caller has it already.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), domain, model, share, DEFAULT_SEED)
    if key not in _RUNS:
        cols = model_features(_catalog(spark, data_dir), domain)
        features = domain_features(spark, data_dir, domain) if features is None else features
        _RUNS[key] = pipeline.find_anomalies(features, cols, TIME_COLUMN[domain], domain,
                                             model=model, share=share, seed=DEFAULT_SEED)
    if stage is not None:
        stage(_RUNS[key])
    return _RUNS[key]


def tree_training_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: its anomalies (label 1) and all normal rows (label 0), with hold-out part and fold."""
    mined = _mined(spark, data_dir, stage=pipeline.build_training)
    if mined.training is None:
        return spark.createDataFrame([], "cluster int, id long, label int, part string, fold int, weight double")
    expanded = balance.expand_shared(mined.training, list(range(mined.clusters)))
    return expanded.select("cluster", "id", "label", "part", "fold", "weight")


def oversample_minority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters with three or fewer anomalies, their anomalies repeated to match the normal rows."""
    mined = _mined(spark, data_dir, stage=pipeline.build_training)
    if mined.training is None:
        return spark.createDataFrame([], "cluster int, id long, label int, copy int")
    train = mined.training.where(F.col("part") == "train")
    small = [c for c, (m, _) in balance.class_counts(train).items() if m <= 3]
    if not small:
        return spark.createDataFrame([], "cluster int, id long, label int, copy int")
    subset = train.where(F.col("cluster").isin([*small, balance.SHARED]))
    return balance.oversample(subset).select("cluster", "id", "label", "copy")


def smote_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows of every cluster plus synthetic anomalies towards their nearest anomaly neighbours."""
    mined = _mined(spark, data_dir, stage=pipeline.build_training)
    if mined.training is None:
        return spark.createDataFrame([], "cluster int, id long, label int, synthetic boolean, copy int")
    from ledgerlens.mining.matrix import column_stats
    train = mined.training.where(F.col("part") == "train")
    stats = column_stats(train, mined.columns)
    scale = {c: stats[c][1] for c in mined.columns}
    return balance.smote(train, mined.columns, scale, DEFAULT_SEED)


def fit_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes of each cluster's fitted tree: path, split, size, class weights, prediction."""
    mined = _mined(spark, data_dir)
    rows = []

    def walk(c, node, path):
        feat = mined.columns[node.feature] if node.feature is not None else None
        rows.append((c, path, feat, node.threshold, node.n, node.w[0], node.w[1], node.prediction))
        if node.feature is not None:
            walk(c, node.left, path + "L")
            walk(c, node.right, path + "R")

    for c, tree in sorted(mined.trees.items()):
        walk(c, tree, "")
    return spark.createDataFrame(rows, "cluster int, path string, feature string, threshold double, size long, "
                                       "weight_normal double, weight_anomaly double, prediction int")


def tune_rule_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated mean and deviation of anomaly F1 over the depth / leaf / split grid."""
    mined = _mined(spark, data_dir)
    return spark.createDataFrame(mined.cv, "cluster int, max_depth int, min_samples_leaf int, "
                                           "min_samples_split int, mean_f1 double, std_f1 double, chosen boolean")


def evaluate_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out metrics of each cluster's tree."""
    mined = _mined(spark, data_dir)
    if mined.evaluation is None:
        return spark.createDataFrame([], "cluster int, f1_anomaly double")
    return mined.evaluation


def extract_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold rules of the anomaly leaves, by cluster and support."""
    return pipeline.rule_table(spark, _mined(spark, data_dir))


def rule_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer rule document with catalog metadata on every condition."""
    mined = _mined(spark, data_dir)
    doc = pipeline.rule_document(pipeline.rule_table(spark, mined), _catalog(spark, data_dir))
    return doc.select(F.lit("transfer").alias("domain"), "rule_doc")


def _summary(spark, data_dir, mined_list: list, domain: str) -> DataFrame:
    parts = []
    for m in mined_list:
        doc = pipeline.rule_document(pipeline.rule_table(spark, m), _catalog(spark, data_dir))
        parts.append(doc.select(
            F.lit(domain).alias("domain"), F.lit(m.segment).alias("segment"), F.lit(m.status).alias("status"),
            F.lit(m.n_rows).cast("long").alias("n_rows"), F.lit(m.n_anomalies).cast("long").alias("n_anomalies"),
            F.lit(m.clusters).cast("int").alias("clusters"), F.lit(len({(r[0], r[1]) for r in m.rules})).alias("n_rules"),
            "rule_doc", F.lit(pipeline.status_document(m.status)).alias("status_doc")))
    return reduce(DataFrame.unionByName, parts)


def _mine_domain(spark, data_dir, domain, model="iso", share=DEFAULT_SHARE):
    return _summary(spark, data_dir, [_mined(spark, data_dir, domain, model, share)], domain)


def mine_transfer_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine transfer rules end to end; one row with status, counts and the rule document."""
    return _mine_domain(spark, data_dir, "transfer")


def mine_bill_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine bill-payment rules end to end."""
    return _mine_domain(spark, data_dir, "bill_payment")


def mine_withdrawal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cash-withdrawal rules end to end."""
    return _mine_domain(spark, data_dir, "cash_withdrawal")


def mine_internal_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine internal-correction rules end to end."""
    return _mine_domain(spark, data_dir, "internal_txn")


def mine_activity_segments(spark: SparkSession, data_dir: str, model: str = "iso", share: float = DEFAULT_SHARE,
                           select: bool = False) -> list[pipeline.Mined]:
    """Mine activations and logins, each with its own features."""
    feats = domain_features(spark, data_dir, "account_activity").checkpoint()
    cols = model_features(_catalog(spark, data_dir), "account_activity")
    segs = {"activation": (act.activations(feats), [c for c in cols if c in act.PHONE_WINDOWS]),
            "login": (act.logins(feats), [c for c in cols if c in act.LOGIN_WINDOWS])}
    total = sum(df.count() for df, _ in segs.values())
    return [pipeline.mine(df, c, ACTIVITY.time_col, "account_activity", s, model, share, DEFAULT_SEED, total, select)
            for s, (df, c) in segs.items()]


def mine_activity_rules(spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """Mine activation and login rules separately, then merge the two documents.

    The 100-row minimum applies to both segments together; the anomaly
    minimum to each.  The merged row (segment 'all') joins both rule lists.
    """
    mined = mine_activity_segments(spark, data_dir, share=share)
    total = sum(m.n_rows for m in mined)
    per_segment = _summary(spark, data_dir, mined, "account_activity")
    docs = [r["rule_doc"] for r in per_segment.select("rule_doc").collect()]
    import json
    merged = json.dumps([rule for d in docs for rule in json.loads(d)])
    shortfall = [m.segment + ": " + m.status for m in mined if m.status != "ready"]
    status = "ready" if not shortfall else "; ".join(shortfall)
    all_row = spark.createDataFrame(
        [("account_activity", "all", status, total, sum(m.n_anomalies for m in mined),
          sum(m.clusters for m in mined), sum(len({(r[0], r[1]) for r in m.rules}) for m in mined), merged,
          pipeline.status_document(status))],
        "domain string, segment string, status string, n_rows long, n_anomalies long, clusters int, "
        "n_rules int, rule_doc string, status_doc string")
    return per_segment.unionByName(all_row)


def export_rules(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write transfer's rule and status documents as JSON and its rule table as Parquet."""
    out_dir = out_dir or output_path(spark, "rules")
    mined = _mined(spark, data_dir)
    rules = pipeline.rule_table(spark, mined).withColumn("domain", F.lit("transfer"))
    doc = pipeline.rule_document(pipeline.rule_table(spark, mined), _catalog(spark, data_dir))
    doc.coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, "transfer.json"))
    spark.createDataFrame([(pipeline.status_document(mined.status),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(os.path.join(out_dir, "transfer_status.json"))
    rules.write.mode("overwrite").parquet(os.path.join(out_dir, "rules.parquet"))
    return spark.read.parquet(os.path.join(out_dir, "rules.parquet"))


def rule_backtest(spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """How well each published transfer rule agrees with the unsupervised anomaly flags.

    Per rule: the events it fires on, how many of them the isolation forest
    flags, the share of all flagged events it covers, and precision/recall
    against those flags.  Events outside the model matrix (no event time, or
    a repeat of the same account and second) count as unflagged.  A rule
    that fires mostly on unflagged events is a candidate for review.
    """
    from ledgerlens.plans.rules import conditions, fire
    from ledgerlens.plans.common import collect_config
    # Stored once for both the detector and the rules.
    features = (domain_features(spark, data_dir, "transfer")
                .select("id", "account_id", TIME_COLUMN["transfer"], *FEATURE_COLUMNS).checkpoint())
    mined = _mined(spark, data_dir, "transfer", "iso", share, stage=None, features=features)
    scored = mined.scored if mined.scored is not None else _scored(spark, data_dir, "iso", share)[2]
    flags = scored.select("id", (F.col("outlier_status") == -1).alias("flagged"))
    conds = conditions(read_table(spark, data_dir, "rule_docs"), _catalog(spark, data_dir))
    transfer_conds = [r.asDict() for r in collect_config(conds.where(F.col("domain") == "transfer"), "rules")]
    hits = (fire(features, "transfer", transfer_conds, ["id"]).join(flags, "id", "left")
                .withColumn("flagged", F.coalesce("flagged", F.lit(False))))
    total_flagged = flags.where("flagged").count()
    return (hits.groupBy("version", "rule_index")
                .agg(F.count(F.lit(1)).alias("hits"), F.count(F.when(F.col("flagged"), 1)).alias("flagged_hits"))
                .withColumn("precision", F.col("flagged_hits") / F.col("hits"))
                .withColumn("recall", F.try_divide(F.col("flagged_hits"), F.lit(total_flagged)))
                .orderBy("version", "rule_index"))
