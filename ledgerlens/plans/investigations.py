"""Reports for investigators: money passed on or collected, likely takeovers, corrections, alert cases, rule changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, INTERNAL, TRANSFER, WITHDRAWAL
from ledgerlens.functions.time import DAY, HOUR
from ledgerlens.operators import Trailing, trailing
from ledgerlens.operators.axes import DAYCOL, SEC
from ledgerlens.operators.trailing import LATEST, SUM
from ledgerlens.plans.common import conformed_with_axes
from ledgerlens.plans.internal import reversals
from ledgerlens.plans.rules import rule_hits
from ledgerlens.sources.raw import read_conformed, read_table

# Activities that give someone new access to an account's app.
ACCESS_CHANGES = ("Activation/Reactivation", "Change PIN", "Reset Password")


def outflow_after(arrivals: DataFrame, outflows: dict[str, DataFrame], seconds: int = HOUR) -> DataFrame:
    """Append, per kind of outflow, what ``account_id`` paid from each arrival until ``seconds`` later.

    Both ends count; all frames carry the time axes and ``outflows`` an
    account_id and transaction_amount.  Without an amount the sum is 0.
    """
    # Looking ahead is looking back on a clock that runs the other way.
    back = {SEC: -F.col(SEC)}
    kinds = {name: f"_is_{name}" for name in outflows}
    rows = arrivals.withColumns(back | {flag: F.lit(False) for flag in kinds.values()}
                                | {"_arrival": F.lit(True), "_paid": F.lit(None).cast("double")})
    for name, df in outflows.items():
        legs = df.where(F.col("account_id").isNotNull() & F.col(SEC).isNotNull()).withColumns(back).select(
            "account_id", SEC, DAYCOL, F.col("transaction_amount").alias("_paid"), F.lit(False).alias("_arrival"),
            *[F.lit(kind == name).alias(flag) for kind, flag in kinds.items()])
        rows = rows.unionByName(legs, allowMissingColumns=True)
    summed = trailing(rows, "account_id", [Trailing(name, seconds, SUM, "_paid", flag) for name, flag in kinds.items()])
    return (summed.where("_arrival").withColumns(back | {name: F.coalesce(name, F.lit(0.0)) for name in kinds})
                  .drop("_arrival", "_paid", *kinds.values()))


def pass_through_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incoming transfer, what its receiver sent, withdrew and paid within the next hour.

    An account that passes money on soon after it arrives may be a mule.  Money
    is not split between arrivals: each shows the whole outflow after it.
    """
    transfers = conformed_with_axes(spark, data_dir, TRANSFER)
    arrivals = transfers.where(F.col("dest_account_id").isNotNull() & F.col(SEC).isNotNull()).select(
        "id", F.col("dest_account_id").alias("account_id"), TRANSFER.time_col,
        F.col("transaction_amount").alias("received"), SEC, DAYCOL)
    found = outflow_after(arrivals, {"sent": transfers, "withdrawn": conformed_with_axes(spark, data_dir, WITHDRAWAL),
                                     "paid": conformed_with_axes(spark, data_dir, BILL_PAYMENT)})
    return found.select("id", "account_id", TRANSFER.time_col, "received", "sent", "withdrawn", "paid")


def corrected_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per corrected transaction: the transfer it was, if known, and how often, by whom and when it was corrected."""
    times = F.col(INTERNAL.time_col)
    corrected = (reversals(read_conformed(spark, data_dir, INTERNAL)).where(F.col("transaction_id_orig").isNotNull())
                 .groupBy("transaction_id_orig").agg(
                     F.count("*").alias("corrections"), F.countDistinct("user_id").alias("officers"),
                     F.min(times).alias("first_correction"), F.max(times).alias("last_correction")))
    # Only transfers that were corrected are grouped; the lowest id counts.
    match = F.struct("id", "account_id", F.col(TRANSFER.time_col).alias("transfer_time"))
    originals = (read_conformed(spark, data_dir, TRANSFER).select("transaction_id", match.alias("match"))
                 .join(corrected.select("transaction_id_orig"), F.col("transaction_id") == F.col("transaction_id_orig"), "left_semi")
                 .groupBy("transaction_id").agg(F.min_by("match", F.col("match.id")).alias("match")))
    return corrected.join(originals, F.col("transaction_id_orig") == F.col("transaction_id"), "left").select(
        "transaction_id_orig", F.col("match.id").alias("transfer_id"), "match.account_id", "match.transfer_time",
        "corrections", "officers", "first_correction", "last_correction")


def _received_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers and bill payments with their ``domain``, ``receiver`` and time axes; both must be known."""
    receivers = {TRANSFER: "dest_account_id", BILL_PAYMENT: "dest_phone_number"}
    sent, paid = (conformed_with_axes(spark, data_dir, domain).where(F.col(receiver).isNotNull() & F.col(SEC).isNotNull())
                  .select(F.lit(domain.name).alias("domain"), "id", "account_id", F.col(receiver).alias("receiver"),
                          F.col(domain.time_col).alias("transaction_date"), "transaction_amount", SEC, DAYCOL)
                  for domain, receiver in receivers.items())
    return sent.unionByName(paid)


def first_payments_after(payments: DataFrame, changes: DataFrame, seconds: int = DAY) -> DataFrame:
    """An account's first payments to a receiver, if made at most ``seconds`` after one of ``changes``.

    Appends how many ``changes`` lie in that time, both ends included, and
    when the latest was (``changed_at``).  First payments to one receiver in the
    same second all count.  Both frames carry an account_id and the time axes;
    rows without either take no part.
    """
    pair = ["domain", "account_id", "receiver"]
    # The join key has the time, so the payments of a busy pair are spread.
    firsts = payments.join(payments.groupBy(pair).agg(F.min(SEC).alias(SEC)), [*pair, SEC], "left_semi")
    rows = firsts.withColumn("_change", F.lit(False)).unionByName(
        changes.where(F.col("account_id").isNotNull() & F.col(SEC).isNotNull())
               .select("account_id", SEC, DAYCOL, F.lit(True).alias("_change")), allowMissingColumns=True)
    seen = trailing(rows, "account_id", [Trailing("changes", seconds, where="_change"),
                                         Trailing("changed_at", seconds, LATEST, where="_change")])
    return (seen.where(~F.col("_change") & (F.col("changes") > 0)).drop("_change")
                .withColumn("changed_at", F.timestamp_add("SECOND", F.col("changed_at") - F.col(SEC), "transaction_date")))


def takeover_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """First payments to a receiver within a day after the account's app access was changed.

    Whoever takes over an account resets its access and then pays someone that
    the account has never paid.
    """
    activity = conformed_with_axes(spark, data_dir, ACTIVITY).where(F.col("activity_type_name").isin(*ACCESS_CHANGES))
    return first_payments_after(_received_payments(spark, data_dir), activity).select(
        "domain", "id", "account_id", "receiver", "transaction_date", "transaction_amount", "changed_at", "changes")


def episodes(payments: DataFrame, gap: int = HOUR, min_senders: int = 2) -> DataFrame:
    """Runs of payments to one receiver, each at most ``gap`` seconds after the one before, by ``min_senders`` or more.

    An episode may last for any time.  Unknown senders do not count as
    senders; without any amount the sum is 0.
    """
    key = ["domain", "receiver"]
    # One row a second bounds what the window holds of a busy receiver by the calendar.
    in_order = Window.partitionBy(key).orderBy(SEC)
    seconds = payments.select(*key, SEC).distinct().withColumn("_before", F.lag(SEC).over(in_order))
    begins = F.when(F.col("_before").isNull() | (F.col(SEC) - F.col("_before") > gap), F.col(SEC))
    seconds = seconds.select(*key, SEC, F.max(begins).over(in_order).alias("_start"))
    return (payments.join(seconds, [*key, SEC]).groupBy(*key, "_start").agg(
                F.min("transaction_date").alias("start_time"), F.max("transaction_date").alias("end_time"),
                F.count("*").alias("payments"), F.countDistinct("account_id").alias("senders"),
                F.coalesce(F.sum("transaction_amount"), F.lit(0.0)).alias("amount"))
            .where(F.col("senders") >= min_senders).drop("_start"))


def collection_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers that collect money from several senders in quick succession, one row per episode.

    Mule accounts and wallets gather the money of several victims this way.
    """
    return episodes(_received_payments(spark, data_dir))


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rule versions (``of``, ``new``), with the next lower (``old``) and whether none is higher."""
    versions = read_table(spark, data_dir, "rule_docs").select(F.col("domain").alias("of"), F.col("version").alias("new")).distinct()
    order = Window.partitionBy("of").orderBy("new")
    return versions.select("of", "new", F.lag("new").over(order).alias("old"), F.lead("new").over(order).isNull().alias("latest"))


def alert_cases(hits: DataFrame) -> DataFrame:
    """One row per account with the rules and events behind its alerts."""
    event, rule = F.struct("domain", "id"), F.struct("domain", "rule_index")
    # Domains and rules are few, so their sets stay small; events are counted by a distinct aggregation.
    return hits.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.size(F.collect_set("domain")).cast("long").alias("domains"), F.size(F.collect_set(rule)).cast("long").alias("rules"),
        F.countDistinct(event).alias("events"), F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time"))


def account_alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The case list: accounts with alerts of every domain's newest rules."""
    newest = _versions(spark, data_dir).where("latest")
    hits = rule_hits(spark, data_dir, keep_time=True)
    return alert_cases(hits.join(newest, (F.col("domain") == F.col("of")) & (F.col("version") == F.col("new")), "left_semi"))


def version_changes(hits: DataFrame, versions: DataFrame) -> DataFrame:
    """Events that each version flags and the one before it did not, the reverse, and those that both flag."""
    steps = versions.where(F.col("old").isNotNull()).select("of", "new", "old")

    def flagged(by: str, is_new: bool) -> DataFrame:
        on = (F.col("domain") == F.col("of")) & (F.col("version") == F.col(by))
        return hits.join(steps, on).select("of", "new", "id", F.lit(is_new).alias("now"), F.lit(not is_new).alias("before"))

    events = flagged("new", True).unionByName(flagged("old", False)).groupBy("of", "new", "id").agg(
        F.max("now").alias("now"), F.max("before").alias("before"))

    def number(of: Column) -> Column:
        return F.count(F.when(of, 1))

    counts = events.groupBy("of", "new").agg(
        number(F.col("now") & ~F.col("before")).alias("added"), number(~F.col("now") & F.col("before")).alias("removed"),
        number(F.col("now") & F.col("before")).alias("kept"))
    return steps.join(counts, ["of", "new"], "left").select(
        F.col("of").alias("domain"), F.col("new").alias("version"), F.col("old").alias("previous_version"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("added", "removed", "kept")])


def rule_version_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every new version of the published rules changes, before it goes live."""
    return version_changes(rule_hits(spark, data_dir), _versions(spark, data_dir))
