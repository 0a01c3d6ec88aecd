"""Transfer features: bursts, destinations, money flow, ranks, travel, pooled ratios.

``with_*`` functions take a conformed transfer frame carrying the time axes
(see ``prepare``) and append feature columns.  The functions named like the
queries take ``(spark, data_dir)`` and return ``id`` plus their features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import HOME_BANK, HOME_COUNTRY, TRANSFER
from ledgerlens.functions.math import ratio_or
from ledgerlens.functions.time import DAY, HOUR, MINUTE
from ledgerlens.operators import (COUNT_KINDS, Trailing, conditional_rank, daily_dense_rank, drop_axes,
                                  flow_ratio, pooled_mean, trailing, trailing_days, travel, with_time_axes)
from ledgerlens.operators.axes import SEC
from ledgerlens.operators.flow import IS_OUT
from ledgerlens.sources.raw import read_conformed

COUNT, SUM, DISTINCT = COUNT_KINDS

COUNT_WINDOWS = {"trx30s": 30, "trx1m": MINUTE, "trx30m": 30 * MINUTE, "trx1h": HOUR}
DEST_WINDOWS = {"dest1m": MINUTE, "dest30m": 30 * MINUTE}
AMOUNT_WINDOWS = {"amt30s": 30, "amt1m": MINUTE, "amt30m": 30 * MINUTE, "amt1h": HOUR}
FLOW_WINDOWS = {"5m": 5 * MINUTE, "30m": 30 * MINUTE, "1h": HOUR}
LONGEST_WINDOW = max(*COUNT_WINDOWS.values(), *DEST_WINDOWS.values(), *FLOW_WINDOWS.values())
# Night bands as [first hour, last hour] inclusive.
HOUR_BANDS = {"time_0_5": (0, 4), "time_0_3": (0, 2), "time_21_0": (21, 23)}
SMALL_LIMITS = {"trx_5k": 5000.0, "trx_10k": 10000.0}

FEATURE_COLUMNS = [
    "dest_acc", "acc", "ibft_out", "ibft_in",
    "amtout5m", "amtin5m", "inout5m", "amtout30m", "amtin30m", "inout30m", "amtout1h", "amtin1h", "inout1h",
    "trx_dec", "trx_5k", "trx_10k", "time_0_5", "time_0_3", "time_21_0",
    "trx30s", "trx1m", "dest1m", "trx30m", "dest30m", "trx1h", "velocity", "amtratio30d", "amtratio90d",
]


def prepare(conformed: DataFrame) -> DataFrame:
    """Add the integer time axes the operators share."""
    return with_time_axes(conformed, TRANSFER.time_col)


def conformed_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare(read_conformed(spark, data_dir, TRANSFER))


def _specs(windows: dict[str, int], kind: str, value: str | None = None, where: str | None = None):
    return [Trailing(n, s, kind, value, where) for n, s in windows.items()]


def with_counts(df: DataFrame) -> DataFrame:
    return trailing(df, "account_id", _specs(COUNT_WINDOWS, COUNT))


def with_destinations(df: DataFrame) -> DataFrame:
    return trailing(df, "account_id", _specs(DEST_WINDOWS, DISTINCT, "dest_account_id"))


def with_amounts(df: DataFrame) -> DataFrame:
    return trailing(df, "account_id", _specs(AMOUNT_WINDOWS, SUM, "transaction_amount"))


def inflow_legs(df: DataFrame) -> DataFrame:
    """Each transfer as money arriving at its destination account."""
    return df.select(F.col("dest_account_id").alias("account_id"), "transaction_amount", SEC, "_day")


def with_flow(df: DataFrame, extra: list[Trailing] | None = None, source: DataFrame | None = None) -> DataFrame:
    inflows = inflow_legs(source if source is not None else df)
    return flow_ratio(df, inflows, "account_id", "transaction_amount", FLOW_WINDOWS, extra=extra)


def with_pooled_ratio(df: DataFrame, days: list[int], avg_fmt: str = "avgamt{d}d",
                      ratio_fmt: str = "amtratio{d}d", source: DataFrame | None = None) -> DataFrame:
    pooled = pooled_mean(df, "account_id", "transaction_amount", days, source)
    outs = {}
    for d in days:
        outs[avg_fmt.format(d=d)] = F.col(f"_avg{d}")
        outs[ratio_fmt.format(d=d)] = ratio_or(F.col("transaction_amount"), F.col(f"_avg{d}"), 1.0)
    return pooled.withColumns(outs).drop(*[f"_avg{d}" for d in days])


def with_trailing_mean_ratio(df: DataFrame, days: list[int] = (30, 90)) -> DataFrame:
    sums = trailing_days(df, "account_id", "transaction_amount", list(days))
    outs = {}
    for d in days:
        mean = F.try_divide(F.col(f"_s{d}"), F.col(f"_n{d}"))
        outs[f"mean{d}d"] = mean
        outs[f"ratio{d}d"] = ratio_or(F.col("transaction_amount"), mean, 1.0)
    return sums.withColumns(outs).drop(*[f"_{k}{d}" for d in days for k in ("s", "n")])


def with_fan_out(df: DataFrame) -> DataFrame:
    return daily_dense_rank(df, "account_id", "dest_account_id", "dest_acc")


def with_fan_in(df: DataFrame) -> DataFrame:
    return daily_dense_rank(df, "dest_account_id", "account_id", "acc")


def _home(col: str):
    return F.col(col) == F.lit(HOME_BANK)


def _other_bank(col: str):
    return F.col(col).isNotNull() & (F.col(col) != F.lit(HOME_BANK))


def with_interbank_out(df: DataFrame) -> DataFrame:
    return conditional_rank(df, "account_id", {"ibft_out": _home("account_bank") & _other_bank("dest_bank")})


def with_interbank_in(df: DataFrame) -> DataFrame:
    return conditional_rank(df, "dest_account_id", {"ibft_in": _other_bank("account_bank") & _home("dest_bank")})


def small_amount_flags() -> dict:
    return {name: F.col("transaction_amount") <= F.lit(limit) for name, limit in SMALL_LIMITS.items()}


def hour_band_flags(ts_col: str, names: dict[str, tuple[int, int]] = HOUR_BANDS) -> dict:
    h = F.hour(F.col(ts_col))
    return {name: h.between(lo, hi) for name, (lo, hi) in names.items()}


def with_small_amounts(df: DataFrame) -> DataFrame:
    return conditional_rank(df, "account_id", small_amount_flags())


def with_hours(df: DataFrame) -> DataFrame:
    return conditional_rank(df, "account_id", hour_band_flags(TRANSFER.time_col))


def with_december(df: DataFrame, source: DataFrame | None = None) -> DataFrame:
    return conditional_rank(df, "account_id", {"trx_dec": F.month(F.col(TRANSFER.time_col)) == 12},
                            period="month", source=source)


def with_foreign(df: DataFrame) -> DataFrame:
    c = F.col("account_country")
    return conditional_rank(df, "account_id", {"trx_country": c.isNotNull() & (c != F.lit(HOME_COUNTRY))})


def with_travel(df: DataFrame, speed: str | None = "velocity", source: DataFrame | None = None) -> DataFrame:
    return travel(df, "account_id", "account_lat", "account_lon", speed=speed, source=source)


# ---------------------------------------------------------------- queries

def _ids(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select("id", *cols)


def transfer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers by the sender in trailing 30 s, 1 min, 30 min and 1 h windows."""
    return _ids(with_counts(conformed_transfers(spark, data_dir)), list(COUNT_WINDOWS))


def transfer_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct destination accounts of the sender in trailing 1 min and 30 min."""
    return _ids(with_destinations(conformed_transfers(spark, data_dir)), list(DEST_WINDOWS))


def transfer_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount sent by the sender in trailing 30 s, 1 min, 30 min and 1 h."""
    return _ids(with_amounts(conformed_transfers(spark, data_dir)), list(AMOUNT_WINDOWS))


def burst_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transfers with another transfer of the same sender in the 30 s before them."""
    df = conformed_transfers(spark, data_dir)
    specs = _specs(COUNT_WINDOWS, COUNT) + _specs(DEST_WINDOWS, DISTINCT, "dest_account_id")
    feats = trailing(df, "account_id", specs)
    return (feats.where(F.col("trx30s") > 1)
                 .select("id", "account_id", "transaction_date", "transaction_amount", "dest_account_id",
                         "trx30s", "trx1m", "dest1m"))


def transfer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money sent, money received and their ratio in trailing 5 min, 30 min, 1 h."""
    cols = [f"{p}{w}" for w in FLOW_WINDOWS for p in ("amtout", "amtin", "inout")]
    return _ids(with_flow(conformed_transfers(spark, data_dir)), cols)


def transfer_amount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount over the sender's pooled 30- and 90-day trailing average."""
    out = with_pooled_ratio(conformed_transfers(spark, data_dir), [30, 90])
    return _ids(out, ["avgamt30d", "amtratio30d", "avgamt90d", "amtratio90d"])


def transfer_amount_ratio_60d(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-day variant of the pooled average ratio."""
    out = with_pooled_ratio(conformed_transfers(spark, data_dir), [60])
    return _ids(out, ["avgamt60d", "amtratio60d"])


def trailing_mean_amount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount over the sender's own trailing 30- and 90-day mean at that moment."""
    out = with_trailing_mean_ratio(conformed_transfers(spark, data_dir))
    return _ids(out, ["mean30d", "ratio30d", "mean90d", "ratio90d"])


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of the destination, in text order, within sender and day."""
    return _ids(with_fan_out(conformed_transfers(spark, data_dir)), ["dest_acc"])


def fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of the sender, in text order, within destination and day."""
    return _ids(with_fan_in(conformed_transfers(spark, data_dir)), ["acc"])


def interbank_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of a home-bank sender's transfers to other banks."""
    return _ids(with_interbank_out(conformed_transfers(spark, data_dir)), ["ibft_out"])


def interbank_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of other-bank transfers arriving at a home-bank account."""
    return _ids(with_interbank_in(conformed_transfers(spark, data_dir)), ["ibft_in"])


def small_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of the sender's transfers of at most 5000 and at most 10000."""
    return _ids(with_small_amounts(conformed_transfers(spark, data_dir)), list(SMALL_LIMITS))


def transfer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of the sender's night transfers per hour band."""
    return _ids(with_hours(conformed_transfers(spark, data_dir)), list(HOUR_BANDS))


def seasonal_december(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order of the sender's December transfers, all years pooled."""
    return _ids(with_december(conformed_transfers(spark, data_dir)), ["trx_dec"])


def foreign_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order of the sender's transfers from accounts registered abroad."""
    return _ids(with_foreign(conformed_transfers(spark, data_dir)), ["trx_country"])


def transfer_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Km and hours since the sender's previous transfer."""
    return _ids(with_travel(conformed_transfers(spark, data_dir), speed=None), ["distance", "hours"])


def transfer_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel speed since the sender's previous transfer."""
    return _ids(with_travel(conformed_transfers(spark, data_dir)), ["velocity"])


# ---------------------------------------------------------------- feature table

NARROW_COLUMNS = ["id", "account_id", "dest_account_id", "account_bank", "dest_bank", "transaction_amount",
                  TRANSFER.time_col, "account_lat", "account_lon", SEC, "_day"]
SENDER_FEATURES = [c for c in FEATURE_COLUMNS if c not in ("acc", "ibft_in")]
RECEIVER_FEATURES = ["acc", "ibft_in"]
POOLED_DAYS = [30, 90]
HISTORY_FEATURES = ["trx_dec", "velocity", *(f"amtratio{d}d" for d in POOLED_DAYS)]
DAILY_FEATURES = [c for c in SENDER_FEATURES if c not in HISTORY_FEATURES]


def narrow_base(df: DataFrame) -> DataFrame:
    """The columns every transfer feature reads, from a frame with time axes."""
    return df.select(*NARROW_COLUMNS)


def with_daily_features(df: DataFrame, inflows: DataFrame) -> DataFrame:
    """The sender features that depend on the sender's day and on the hour before: windows, flows, ranks, fan-out.

    ``df`` must hold all rows of each (sender, day) it contains, and ``inflows`` the transfers that those senders
    received by then.
    """
    specs = (_specs(COUNT_WINDOWS, COUNT, where=IS_OUT)
             + _specs(DEST_WINDOWS, DISTINCT, "dest_account_id", where=IS_OUT))
    out = with_flow(df, extra=specs, source=inflows)
    out = conditional_rank(out, "account_id", {
        "ibft_out": _home("account_bank") & _other_bank("dest_bank"),
        **small_amount_flags(), **hour_band_flags(TRANSFER.time_col)})
    return with_fan_out(out)


def with_history_order(df: DataFrame, source: DataFrame) -> DataFrame:
    """Speed since the sender's previous transfer, and its order among all December ones."""
    return with_december(with_travel(df, source=source), source=source)


def sender_features(base: DataFrame, keep: tuple = ("id",)) -> DataFrame:
    """The ``keep`` columns and every sender-keyed feature of the rows of ``base``, which holds all transfers.

    The chain shares (account, day) partitioning: pooled ratios, one ledger
    pass for counts, destinations and flows, then ranks and travel.
    """
    out = with_daily_features(with_pooled_ratio(base, POOLED_DAYS, source=base), base)
    return with_history_order(out, base).select(*keep, *SENDER_FEATURES)


def history_features(base: DataFrame) -> DataFrame:
    """id and the features that depend on all transfers of a sender; ``base`` must hold all of each sender's."""
    out = with_history_order(with_pooled_ratio(base, POOLED_DAYS, source=base), base)
    return out.select("id", *HISTORY_FEATURES)


def receiver_features(base: DataFrame) -> DataFrame:
    """id, acc and ibft_in; ``base`` must hold all rows of each (destination, day) it contains."""
    recv = base.select("id", "account_id", "dest_account_id", "account_bank", "dest_bank", SEC, "_day")
    return with_interbank_in(with_fan_in(recv)).select("id", *RECEIVER_FEATURES)


def event_features(conformed: DataFrame) -> DataFrame:
    """id, sender, event time and features of every transfer: all that rules and models read.

    The other event columns are neither read nor joined.
    """
    base = narrow_base(prepare(conformed)).checkpoint(eager=True)
    sent = sender_features(base, keep=("id", "account_id", TRANSFER.time_col))
    return sent.join(receiver_features(base), "id").select("id", "account_id", TRANSFER.time_col, *FEATURE_COLUMNS)


def transfer_features(conformed: DataFrame) -> DataFrame:
    """The transfer feature table: 28 event columns and 28 features, one row per id.

    Features are computed on a narrow projection that is checkpointed once
    to the shared working folder; every side table (inflow legs, per-day
    summaries) reads that base instead of re-running the chain.  Sender and
    receiver features meet the wide event rows in a single join by id.
    """
    df = prepare(conformed)
    base = narrow_base(df).checkpoint(eager=True)
    feats = sender_features(base).join(receiver_features(base), "id")
    return drop_axes(df).join(feats, "id").select(*TRANSFER.columns, *FEATURE_COLUMNS)


def build_transfer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transfer feature table, written as Parquet."""
    from ledgerlens.plans.common import written
    return written(spark, transfer_features(read_conformed(spark, data_dir, TRANSFER)), "transfer_features")
