"""Published rule documents: flattening, evaluation on feature tables, monitoring.

A rule document is a JSON list of rules; a rule is a list of conditions and
fires when all of them hold.  A condition names a feature indirectly, by its
source, type, window and filter; the feature catalog resolves it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.plans.common import collect_config
from ledgerlens.plans.mining_queries import TIME_COLUMN, domain_features
from ledgerlens.sources.raw import read_table

RULE_DOC_SCHEMA = (
    "array<array<struct<feature: struct<source_id: string, type: string, "
    "params_timeseries: struct<unit: string, value: int>, "
    "params_check: struct<value: double, condition: string>, filter: string>>>>"
)

# Time columns of the feature tables, for daily monitoring.
TIME_COLUMNS = {"transfer": "transaction_date", "bill_payment": "transaction_date",
                "cash_withdrawal": "transaction_date", "account_activity": "activity_date",
                "internal_txn": "transaction_date"}


def canonical_json(col):
    """JSON text with object keys in a fixed order, so equal values compare equal."""
    return F.to_json(F.parse_json(col))


def conditions(rule_docs: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per condition of every document, resolved to a catalog feature."""
    rules = rule_docs.select("domain", "version",
                             F.posexplode(F.from_json("rule_doc", RULE_DOC_SCHEMA)).alias("rule_index", "rule"))
    conds = rules.select("domain", "version", "rule_index",
                         F.posexplode("rule").alias("position", "c"))
    flat = conds.select(
        "domain", "version", F.col("rule_index").cast("int"), F.col("position").cast("int"),
        F.col("c.feature.type").alias("_type"), F.col("c.feature.source_id").alias("_source"),
        F.col("c.feature.params_check.condition").alias("condition"),
        F.col("c.feature.params_check.value").alias("threshold"),
        F.col("c.feature.params_timeseries.unit").alias("window_unit"),
        F.col("c.feature.params_timeseries.value").alias("window_value"),
        canonical_json(F.col("c.feature.filter")).alias("_filter"))
    cat = catalog.select(F.col("feature"), F.col("rule_type").alias("_ct"), F.col("source_id").alias("_cs"),
                         F.col("window_unit").alias("_cu"), F.col("window_value").alias("_cv"),
                         canonical_json(F.col("filter_json")).alias("_cf"))
    match = ((F.col("_type") == F.col("_ct")) & (F.col("_source") == F.col("_cs"))
             & (F.col("window_unit") == F.col("_cu")) & (F.col("window_value") == F.col("_cv"))
             & (F.col("_filter") == F.col("_cf")))
    return (flat.join(cat, match, "left")
                .select("domain", "version", "rule_index", "position", "feature", "condition", "threshold",
                        "window_unit", "window_value"))


def rule_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rule conditions, one row each, with the catalog feature they test."""
    return conditions(read_table(spark, data_dir, "rule_docs"), read_table(spark, data_dir, "feature_catalog"))


def feature_table(spark: SparkSession, data_dir: str, domain: str) -> DataFrame | None:
    """A domain's feature table; None for a domain without one."""
    return domain_features(spark, data_dir, domain) if domain in TIME_COLUMN else None


def fire(features: DataFrame, domain: str, conds: list, keep: list[str]) -> DataFrame:
    """Rows of one feature table with (version, rule_index) of every rule that fires.

    All rules of the domain are evaluated in one pass over the table: each
    rule is one AND of threshold tests, and the fired rules of a row are
    exploded.  An unresolved feature or a NULL value fails its condition.
    """
    rules: dict[tuple[int, int], list] = {}
    for c in conds:
        rules.setdefault((c["version"], c["rule_index"]), []).append(c)
    cols = set(features.columns)
    hits = []
    for (version, index), cs in sorted(rules.items()):
        tests = []
        for c in cs:
            if c["feature"] is None or c["feature"] not in cols or c["threshold"] is None:
                tests.append(F.lit(False))
            elif c["condition"] == ">":
                tests.append(F.col(c["feature"]) > F.lit(c["threshold"]))
            elif c["condition"] == "<=":
                tests.append(F.col(c["feature"]) <= F.lit(c["threshold"]))
            else:
                tests.append(F.lit(False))
        holds = F.coalesce(reduce(lambda a, b: a & b, tests), F.lit(False))
        hits.append(F.when(holds, F.struct(F.lit(version).alias("version"), F.lit(index).alias("rule_index"))))
    if not hits:
        return features.sparkSession.createDataFrame(
            [], "domain string, version int, rule_index int, " + ", ".join(f"{k} {t}" for k, t in features.select(*keep).dtypes))
    fired = F.filter(F.array(*hits), lambda x: x.isNotNull())
    return (features.select(*keep, F.explode(fired).alias("_hit"))
                    .select(F.lit(domain).alias("domain"), F.col("_hit.version").cast("int").alias("version"),
                            F.col("_hit.rule_index").cast("int").alias("rule_index"), *keep))


def rule_hits(spark: SparkSession, data_dir: str, keep_time: bool = False) -> DataFrame:
    """Fired (domain, version, rule_index, id), with account and event time on request."""
    conds = conditions(read_table(spark, data_dir, "rule_docs"), read_table(spark, data_dir, "feature_catalog"))
    by_domain: dict[str, list] = {}
    for r in collect_config(conds, "rule conditions"):
        by_domain.setdefault(r["domain"], []).append(r.asDict())
    known = "domain string, version int, rule_index int, id long"
    parts = [spark.createDataFrame([], known + (", account_id string, event_time timestamp_ntz" if keep_time else ""))]
    for domain, cs in sorted(by_domain.items()):
        feats, keep = feature_table(spark, data_dir, domain), ["id"]
        if feats is None:
            continue
        if keep_time:
            feats = feats.withColumn("event_time", F.col(TIME_COLUMNS[domain]))
            keep = ["id", "account_id", "event_time"]
        parts.append(fire(feats, domain, cs, keep))
    return reduce(DataFrame.unionByName, parts)


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (document, rule, event) where a published rule fires on its domain's features."""
    return rule_hits(spark, data_dir).select("domain", "version", "rule_index", "id")


def rule_hit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily hits and distinct accounts of each published rule."""
    hits = rule_hits(spark, data_dir, keep_time=True)
    return (hits.groupBy("domain", "version", "rule_index", F.to_date("event_time").alias("day"))
                .agg(F.count(F.lit(1)).alias("hits"), F.countDistinct("account_id").alias("accounts")))
