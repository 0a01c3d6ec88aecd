"""Keeping mined rules current: drift of the features, and scoring with a saved detector."""

from __future__ import annotations

import datetime
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.mining import matrix as mx
from ledgerlens.mining.drift import monthly_shift
from ledgerlens.mining.iforest import QUANTILE_ACCURACY, fit_forest, load_detector, raw_scores, save_detector, score_with
from ledgerlens.mining.robust import chi_square_outliers as chi_square
from ledgerlens.plans import activity as act
from ledgerlens.plans.mining_queries import DEFAULT_SEED, DEFAULT_SHARE, TIME_COLUMN, domain_features
from ledgerlens.session import output_path
from ledgerlens.sources.raw import read_table


def feature_values(features: DataFrame, columns: list[str], time_col: str) -> DataFrame:
    """One row per event and feature: feature, month, value.  Events without a time are left out."""
    values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    return (features.where(F.col(time_col).isNotNull())
            .select(F.trunc(F.col(time_col), "month").alias("month"), F.explode(values).alias("_v"))
            .select("_v.feature", "month", "_v.value"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per modelled feature and month, how far its distribution moved since the month before.

    Large shifts tell that rules mined on older events no longer fit.
    """
    catalog, parts = read_table(spark, data_dir, "feature_catalog"), []
    for domain, time_col in TIME_COLUMN.items():
        columns = mx.model_features(catalog, domain)
        features = domain_features(spark, data_dir, domain)
        if domain != "account_activity":
            features = features.select(time_col, *columns)
        features = features.checkpoint()  # the means and the distributions read it apart
        segments = [(features, columns)]
        if domain == "account_activity":  # each segment has features of its own
            segments = [(act.activations(features), [c for c in columns if c in act.PHONE_WINDOWS]),
                        (act.logins(features), [c for c in columns if c in act.LOGIN_WINDOWS])]
        parts += [feature_values(df, cols, time_col).withColumn("domain", F.lit(domain)) for df, cols in segments if cols]
    return monthly_shift(reduce(DataFrame.unionByName, parts), ["domain", "feature"])


def chi_square_outliers(spark: SparkSession, data_dir: str, share: float = DEFAULT_SHARE) -> DataFrame:
    """Transfers beyond a chi-square distance from the bulk, however many or few they are."""
    columns = mx.model_features(read_table(spark, data_dir, "feature_catalog"), "transfer")
    matrix = mx.transfer_matrix(spark, data_dir).checkpoint()
    z = mx.standardize(matrix, mx.column_stats(matrix, columns))
    return chi_square(z, columns, share).select("id", "anomaly_score", "cutoff", "outlier_status")


def fit_detector(matrix: DataFrame, columns: list[str], path: str, share: float = DEFAULT_SHARE,
                 seed: int = DEFAULT_SEED) -> None:
    """Fit an isolation forest to the matrix and save it with its cut-off: a ``share`` of the rows lies below."""
    forest = fit_forest(matrix, columns, seed=seed)
    cutoff = raw_scores(matrix, forest).agg(F.percentile_approx("_iso_raw", share, QUANTILE_ACCURACY)).first()[0]
    save_detector(matrix.sparkSession, forest, cutoff, path)


def score_new_transfers(spark: SparkSession, data_dir: str, cutoff: datetime.date = datetime.date(2024, 12, 1),
                        share: float = DEFAULT_SHARE) -> DataFrame:
    """Fit the detector to transfers before ``cutoff``, save it, and score the later ones with what was saved."""
    columns = mx.model_features(read_table(spark, data_dir, "feature_catalog"), "transfer")
    features = domain_features(spark, data_dir, "transfer")
    time = F.col(TRANSFER.time_col)
    rows = features.select("id", "account_id", time, *columns).checkpoint()
    matrix = mx.model_matrix(rows, columns, TRANSFER.time_col).join(rows.select("id", time), "id").checkpoint()
    later = matrix.where(time >= F.lit(cutoff))
    past = matrix.where(time < F.lit(cutoff))
    if past.isEmpty():
        raise ValueError(f"no transfers before {cutoff} to fit the detector to")
    path = output_path(spark, f"detectors/transfer-{uuid.uuid4().hex}")
    fit_detector(past, columns, path, share)
    return score_with(later, *load_detector(spark, path)).select("id", TRANSFER.time_col, "anomaly_score", "outlier_status")
