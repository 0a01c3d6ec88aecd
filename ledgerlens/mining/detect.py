"""Anomaly detection by model name: isolation forest, robust distance, or both."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.mining.iforest import isolation_forest
from ledgerlens.mining.robust import mahalanobis_outliers

MODELS = ("iso", "mcd", "isomcd")


def consensus_outliers(df: DataFrame, columns: list[str], share: float = 0.10, seed: int = 42) -> DataFrame:
    """Anomalous only when both detectors agree; the score is the product of both scores."""
    iso = isolation_forest(df, columns, share, seed=seed) \
        .withColumnRenamed("anomaly_score", "_iso_score").withColumnRenamed("outlier_status", "_iso_status")
    both = mahalanobis_outliers(iso, columns, share) \
        .withColumnRenamed("anomaly_score", "_mcd_score").withColumnRenamed("outlier_status", "_mcd_status")
    flagged = (F.col("_iso_status") == -1) & (F.col("_mcd_status") == -1)
    return (both.withColumn("anomaly_score", F.col("_iso_score") * F.col("_mcd_score"))
                .withColumn("outlier_status", F.when(flagged, -1).otherwise(1))
                .drop("_iso_score", "_iso_status", "_mcd_score", "_mcd_status"))


def detect(df: DataFrame, columns: list[str], model: str = "iso", share: float = 0.10, seed: int = 42) -> DataFrame:
    """Score every row with the chosen detector: adds anomaly_score and outlier_status."""
    if model == "iso":
        return isolation_forest(df, columns, share, seed=seed)
    if model == "mcd":
        return mahalanobis_outliers(df, columns, share)
    if model == "isomcd":
        return consensus_outliers(df, columns, share, seed)
    raise ValueError(f"model must be one of {MODELS}")


def outliers(scored: DataFrame) -> DataFrame:
    return scored.where(F.col("outlier_status") == -1)
