"""Cash-withdrawal features: bursts, amounts, night order, cash-out ratio, speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.domains import TRANSFER, WITHDRAWAL
from ledgerlens.functions.time import DAY, HOUR, MINUTE
from ledgerlens.operators import Trailing, conditional_rank, drop_axes, flow_ratio, trailing, travel
from ledgerlens.operators.trailing import SUM
from ledgerlens.plans.common import conformed_with_axes, written
from ledgerlens.plans.transfer import hour_band_flags, inflow_legs

COUNT_WINDOWS = {"trxcw1m": MINUTE, "trxcw5m": 5 * MINUTE, "trxcw1h": HOUR, "trxcw1d": DAY}
AMOUNT_WINDOWS = {"amt1m": MINUTE, "amt5m": 5 * MINUTE, "amt1h": HOUR, "amt1d": DAY}
HOUR_BANDS = {"timecw_0_5": (0, 4), "timecw_0_3": (0, 2), "timecw_21_0": (21, 23)}
FLOW_WINDOWS = {"5m": 5 * MINUTE, "30m": 30 * MINUTE, "1h": HOUR}
FEATURE_COLUMNS = (list(COUNT_WINDOWS) + list(HOUR_BANDS)
                   + [f"inoutcw{w}" for w in FLOW_WINDOWS] + ["velocitycw"])


def with_counts(df: DataFrame) -> DataFrame:
    return trailing(df, "account_id", [Trailing(n, s) for n, s in COUNT_WINDOWS.items()])


def with_amounts(df: DataFrame) -> DataFrame:
    return trailing(df, "account_id",
                    [Trailing(n, s, SUM, "transaction_amount") for n, s in AMOUNT_WINDOWS.items()])


def with_hours(df: DataFrame) -> DataFrame:
    return conditional_rank(df, "account_id", hour_band_flags(WITHDRAWAL.time_col, HOUR_BANDS))


def with_cash_out(withdrawals: DataFrame, transfers: DataFrame) -> DataFrame:
    """Cash withdrawn over money transferred to the account, per trailing window."""
    out = flow_ratio(withdrawals, inflow_legs(transfers), "account_id", "transaction_amount", FLOW_WINDOWS,
                     out_fmt="_cwout{w}", in_fmt="_cwin{w}", ratio_fmt="inoutcw{w}")
    return out.drop(*[f"_cw{s}{w}" for w in FLOW_WINDOWS for s in ("out", "in")])


def with_speed(df: DataFrame) -> DataFrame:
    out = travel(df, "account_id", "cust_lat", "cust_lon", distance="_distance", hours="_hours",
                 speed="velocitycw")
    return out.drop("_distance", "_hours")


def _withdrawals(spark, data_dir):
    return conformed_with_axes(spark, data_dir, WITHDRAWAL)


def withdrawal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals by the account in trailing 1 min, 5 min, 1 h and 1 day."""
    return with_counts(_withdrawals(spark, data_dir)).select("id", *COUNT_WINDOWS)


def withdrawal_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash withdrawn by the account in trailing 1 min, 5 min, 1 h and 24 h."""
    return with_amounts(_withdrawals(spark, data_dir)).select("id", *AMOUNT_WINDOWS)


def withdrawal_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of each account's night withdrawals."""
    return with_hours(_withdrawals(spark, data_dir)).select("id", *HOUR_BANDS)


def cash_out_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawn over received in trailing 5 min, 30 min and 1 h."""
    out = with_cash_out(_withdrawals(spark, data_dir), conformed_with_axes(spark, data_dir, TRANSFER))
    return out.select("id", *[f"inoutcw{w}" for w in FLOW_WINDOWS])


def withdrawal_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel speed since the account's previous withdrawal."""
    return with_speed(_withdrawals(spark, data_dir)).select("id", "velocitycw")


def withdrawal_features(withdrawals: DataFrame, transfers: DataFrame) -> DataFrame:
    """All withdrawal features; rows with any NULL feature are dropped."""
    df = with_speed(with_hours(with_counts(withdrawals)))
    df = with_cash_out(df, transfers)
    return drop_axes(df).dropna(subset=FEATURE_COLUMNS).select(*WITHDRAWAL.columns, *FEATURE_COLUMNS)


def build_withdrawal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cash-withdrawal feature table, written as Parquet."""
    feats = withdrawal_features(_withdrawals(spark, data_dir), conformed_with_axes(spark, data_dir, TRANSFER))
    return written(spark, feats, "cash_withdrawal_features")
