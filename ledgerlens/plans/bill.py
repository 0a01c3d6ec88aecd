"""Bill-payment features: destination-phone bursts, night order, pooled ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import BILL_PAYMENT
from ledgerlens.functions.math import ratio_or
from ledgerlens.functions.time import DAY, HOUR, MINUTE
from ledgerlens.operators import Trailing, conditional_rank, drop_axes, pooled_mean, trailing
from ledgerlens.plans.common import conformed_with_axes, listed_products, written
from ledgerlens.plans.transfer import hour_band_flags

DEST_WINDOWS = {"trxdest1m": MINUTE, "trxdest10m": 10 * MINUTE, "trxdest1h": HOUR, "trxdest1d": DAY}
HOUR_BANDS = {"timebp_0_5": (0, 4), "timebp_0_3": (0, 2), "timebp_21_0": (21, 23)}
FEATURE_COLUMNS = list(DEST_WINDOWS) + list(HOUR_BANDS) + ["amtratiobp30d", "amtratiobp90d"]


def with_destination_counts(listed: DataFrame) -> DataFrame:
    """Payments to the same destination phone, from any account (listed rows only)."""
    return trailing(listed, "dest_phone_number", [Trailing(n, s) for n, s in DEST_WINDOWS.items()])


def with_hours(df: DataFrame) -> DataFrame:
    return conditional_rank(df, "account_id", hour_band_flags(BILL_PAYMENT.time_col, HOUR_BANDS))


def with_amount_ratio(df: DataFrame, days=(30, 90)) -> DataFrame:
    pooled = pooled_mean(df, "account_id", "transaction_amount", list(days))
    outs = {}
    for d in days:
        outs[f"avgamtbp{d}d"] = F.col(f"_avg{d}")
        outs[f"amtratiobp{d}d"] = ratio_or(F.col("transaction_amount"), F.col(f"_avg{d}"), 1.0)
    return pooled.withColumns(outs).drop(*[f"_avg{d}" for d in days])


def _listed(df: DataFrame, products: list[str]) -> DataFrame:
    return df.where(F.col("transaction_type_name").isin(products))


def bill_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 1 min, 10 min, 1 h and 1 day payments per destination phone."""
    df = _listed(conformed_with_axes(spark, data_dir, BILL_PAYMENT), listed_products(spark, data_dir))
    return with_destination_counts(df).select("id", *DEST_WINDOWS)


def bill_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of each account's night payments, all products."""
    return with_hours(conformed_with_axes(spark, data_dir, BILL_PAYMENT)).select("id", *HOUR_BANDS)


def bill_amount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount over the account's pooled 30- and 90-day average, all products."""
    out = with_amount_ratio(conformed_with_axes(spark, data_dir, BILL_PAYMENT))
    return out.select("id", "avgamtbp30d", "amtratiobp30d", "avgamtbp90d", "amtratiobp90d")


def bill_features(conformed_with_time: DataFrame, products: list[str]) -> DataFrame:
    """Hour ranks and ratios over all products, then listed products only, then
    destination counts over listed rows; rows with any NULL feature dropped."""
    df = with_amount_ratio(with_hours(conformed_with_time))
    df = with_destination_counts(_listed(df, products))
    return drop_axes(df).dropna(subset=FEATURE_COLUMNS).select(*BILL_PAYMENT.columns, *FEATURE_COLUMNS)


def build_bill_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bill-payment feature table, written as Parquet."""
    feats = bill_features(conformed_with_axes(spark, data_dir, BILL_PAYMENT), listed_products(spark, data_dir))
    return written(spark, feats, "bill_payment_features")
