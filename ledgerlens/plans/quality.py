"""Data-quality and readiness reports over the raw event tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, DOMAINS, INTERNAL, TRANSFER, WITHDRAWAL
from ledgerlens.functions.time import parse_event_time
from ledgerlens.plans import activity as act
from ledgerlens.plans import internal as internal_plan
from ledgerlens.plans import withdrawal as cw
from ledgerlens.plans.common import conformed_with_axes, listed_products
from ledgerlens.sources.raw import read_raw, table_path

MIN_ROWS = 100
MIN_ANOMALIES = 10


def time_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event table: raw rows, distinct ids, repeated rows, ids with an unusable
    event time and ids without an account.

    Each table is grouped by id once (copies of an id are identical), then
    summed; the five one-row results are unioned.
    """
    parts = []
    for name, domain in DOMAINS.items():
        raw = read_raw(spark, table_path(data_dir, name), domain)
        per_id = raw.groupBy("id").agg(
            F.count(F.lit(1)).alias("n"),
            F.max(parse_event_time(F.col(domain.time_col)).isNull().cast("int")).alias("bad_time"),
            F.max(F.col("account_id").isNull().cast("int")).alias("no_account"))
        parts.append(per_id.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.count(F.lit(1)).cast("long").alias("distinct_ids"),
            F.coalesce(F.sum("bad_time"), F.lit(0)).cast("long").alias("null_time"),
            F.coalesce(F.sum("no_account"), F.lit(0)).cast("long").alias("null_account")))
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "rows", "distinct_ids", (F.col("rows") - F.col("distinct_ids")).alias("repeated_rows"),
                      "null_time", "null_account")


def readiness(n_rows, segment_total, share: float):
    """'empty', 'insufficient' or 'ready' for a row count (Column expressions)."""
    return (F.when(n_rows == 0, F.lit("empty"))
             .when((segment_total < MIN_ROWS) | (F.lit(share) * n_rows < MIN_ANOMALIES), F.lit("insufficient"))
             .otherwise(F.lit("ready")))


def feature_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(domain, segment, n_rows) of every feature table, without materialising
    features that cannot drop rows: transfer keeps every conformed row, bill
    payments keep every listed row and activity/internal keep their segment
    rows.  Withdrawals can lose rows to NULL cash-out ratios, so their
    features are computed."""
    transfers = conformed_with_axes(spark, data_dir, TRANSFER)
    bills = conformed_with_axes(spark, data_dir, BILL_PAYMENT) \
        .where(F.col("transaction_type_name").isin(listed_products(spark, data_dir)))
    withdrawals = cw.withdrawal_features(conformed_with_axes(spark, data_dir, WITHDRAWAL), transfers)
    activity = conformed_with_axes(spark, data_dir, ACTIVITY)
    internal = internal_plan.reversals(conformed_with_axes(spark, data_dir, INTERNAL))

    def count(df, domain, segment):
        return df.agg(F.lit(domain).alias("domain"), F.lit(segment).alias("segment"),
                      F.count(F.lit(1)).cast("long").alias("n_rows"))

    parts = [count(transfers, "transfer", "all"), count(bills, "bill_payment", "all"),
             count(withdrawals, "cash_withdrawal", "all"),
             count(act.activations(activity), "account_activity", "activation"),
             count(act.logins(activity), "account_activity", "login"),
             count(internal, "internal_txn", "all")]
    return reduce(DataFrame.unionByName, parts)


def mining_status(spark: SparkSession, data_dir: str, share: float = 0.10) -> DataFrame:
    """Per domain and segment, whether there is enough data to mine rules.

    Activity segments share the 100-row minimum (it applies to both
    segments together) but need ``share * n >= 10`` each.
    """
    counts = feature_row_counts(spark, data_dir)
    from pyspark.sql import Window
    total = F.sum("n_rows").over(Window.partitionBy("domain"))
    return counts.select("domain", "segment", "n_rows",
                         readiness(F.col("n_rows"), total, share).alias("status"))
