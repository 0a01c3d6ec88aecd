"""App-activity features: phones behind activations, login bursts, travel speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import ACTIVATION_TYPE, ACTIVITY, APP_CHANNELS, LOGIN_TYPE
from ledgerlens.functions.time import DAY, HOUR, MINUTE
from ledgerlens.operators import Trailing, drop_axes, trailing, travel
from ledgerlens.operators.trailing import DISTINCT
from ledgerlens.plans.common import conformed_with_axes, written

PHONE_WINDOWS = {"accopen1m": MINUTE, "accopen10m": 10 * MINUTE, "accopen1h": HOUR, "accopen1d": DAY}
LOGIN_WINDOWS = {"login1m": MINUTE, "login5m": 5 * MINUTE, "login1h": HOUR}
FEATURE_COLUMNS = list(PHONE_WINDOWS) + list(LOGIN_WINDOWS)


def _segment(df: DataFrame, type_name: str) -> DataFrame:
    return df.where((F.col("activity_type_name") == F.lit(type_name))
                    & F.col("activity_channel").isin(list(APP_CHANNELS)))


def activations(df: DataFrame) -> DataFrame:
    return _segment(df, ACTIVATION_TYPE)


def logins(df: DataFrame) -> DataFrame:
    return _segment(df, LOGIN_TYPE)


def with_activation_phones(activation_rows: DataFrame) -> DataFrame:
    return trailing(activation_rows, "account_id",
                    [Trailing(n, s, DISTINCT, "phone_number") for n, s in PHONE_WINDOWS.items()])


def with_login_counts(login_rows: DataFrame) -> DataFrame:
    return trailing(login_rows, "account_id", [Trailing(n, s) for n, s in LOGIN_WINDOWS.items()])


def activation_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct phone numbers behind each account's activations, trailing windows."""
    df = activations(conformed_with_axes(spark, data_dir, ACTIVITY))
    return with_activation_phones(df).select("id", *PHONE_WINDOWS)


def login_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logins per account in trailing 1 min, 5 min and 1 h."""
    df = logins(conformed_with_axes(spark, data_dir, ACTIVITY))
    return with_login_counts(df).select("id", *LOGIN_WINDOWS)


def activity_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Travel speed between an account's consecutive app activities."""
    df = conformed_with_axes(spark, data_dir, ACTIVITY)
    out = travel(df, "account_id", "activity_lat", "activity_lon", distance="_d", hours="_h",
                 speed="velocityact")
    return out.select("id", "velocityact")


def activity_features(conformed_with_time: DataFrame) -> DataFrame:
    """Activation rows with phone counts and login rows with login counts; the
    other segment's columns are 0, so all seven columns always exist."""
    zero = F.lit(0).cast("long")
    act = with_activation_phones(activations(conformed_with_time)) \
        .withColumns({n: zero for n in LOGIN_WINDOWS})
    log = with_login_counts(logins(conformed_with_time)) \
        .withColumns({n: zero for n in PHONE_WINDOWS})
    cols = [*ACTIVITY.columns, *FEATURE_COLUMNS]
    return drop_axes(act).select(*cols).unionByName(drop_axes(log).select(*cols))


def build_activity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account-activity feature table, written as Parquet."""
    return written(spark, activity_features(conformed_with_axes(spark, data_dir, ACTIVITY)),
                   "account_activity_features")
