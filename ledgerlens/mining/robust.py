"""Minimum covariance determinant by iterated Spark aggregates.

Each iteration is one pass computing means and population covariances of
the rows currently kept (p + p(p-1)/2 + p aggregates) and one approximate
quantile of the squared distances; only p x p matrices reach the Spark
driver.  Squared Mahalanobis distance is a plain column expression.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerlens.mining.matrix import covariance
from ledgerlens.mining.stats import chi2_ppf
from ledgerlens.session import ship_package

QUANTILE_ACCURACY = 100000


@dataclass
class RobustFit:
    columns: list[str]
    location: np.ndarray
    covariance: np.ndarray
    precision: np.ndarray
    iterations: int
    support: int


def moments(df: DataFrame, columns: list[str], center=None) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, population covariance) in one pass (see ``matrix.covariance``)."""
    return covariance(df, columns, center)


def log_pseudo_det(cov: np.ndarray, rel_tol: float = 1e-10) -> float:
    """Log of the product of the non-negligible eigenvalues (singular directions ignored)."""
    w = np.linalg.eigvalsh(cov)
    keep = w > rel_tol * max(w.max(), 1e-300)
    return float(np.sum(np.log(w[keep]))) if keep.any() else float("-inf")


def squared_distance(columns: list[str], location: np.ndarray, precision: np.ndarray) -> Column:
    """(x - mu)' P (x - mu) as one arithmetic expression."""
    centred = [F.col(c) - F.lit(float(location[i])) for i, c in enumerate(columns)]
    terms = []
    p = len(columns)
    for i in range(p):
        for j in range(i, p):
            w = float(precision[i, j]) * (1.0 if i == j else 2.0)
            if w != 0.0:
                terms.append(F.lit(w) * centred[i] * centred[j])
    if not terms:
        return F.lit(0.0)
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def with_squared_distance(df: DataFrame, columns: list[str], location: np.ndarray, precision: np.ndarray,
                          out: str = "_d2") -> DataFrame:
    """Append the squared distance, computed per Arrow batch with numpy (cheap to plan each iteration)."""
    ship_package(df.sparkSession)
    schema = T.StructType(list(df.schema.fields) + [T.StructField(out, T.DoubleType())])
    loc, prec = np.asarray(location, dtype=float), np.asarray(precision, dtype=float)

    def add(batches):
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float) - loc
            pdf[out] = np.einsum("ij,jk,ik->i", x, prec, x) if len(x) else np.zeros(0)
            yield pdf

    return df.mapInPandas(add, schema)


def fit_mcd(df: DataFrame, columns: list[str], support: float = 0.99, max_iter: int = 10) -> RobustFit:
    """Concentration steps keeping the ``support`` share of rows nearest the current fit,
    until the (pseudo-)determinant stops falling; then the consistency correction
    and one reweighting step on rows inside the 97.5% chi-square contour."""
    p = len(columns)
    df = df.select(*columns)
    n, mean, cov = moments(df, columns)
    best = log_pseudo_det(cov)
    it = 0
    for it in range(1, max_iter + 1):
        prec = np.linalg.pinv(cov)
        scored = with_squared_distance(df, columns, mean, prec)
        cut = scored.agg(F.percentile_approx("_d2", support, QUANTILE_ACCURACY)).first()[0]
        kept = scored.where(F.col("_d2") <= F.lit(cut)).drop("_d2")
        _, mean2, cov2 = moments(kept, columns, mean)
        det2 = log_pseudo_det(cov2)
        if not det2 < best - 1e-12:
            break
        mean, cov, best = mean2, cov2, det2
    prec = np.linalg.pinv(cov)
    med = with_squared_distance(df, columns, mean, prec).agg(
        F.percentile_approx("_d2", 0.5, QUANTILE_ACCURACY)).first()[0] or 0.0
    scale = med / chi2_ppf(0.5, p) if med > 0 else 1.0
    cov = cov * scale
    prec = np.linalg.pinv(cov)
    inside = with_squared_distance(df, columns, mean, prec).where(F.col("_d2") < F.lit(chi2_ppf(0.975, p))).drop("_d2")
    m, mean_r, cov_r = moments(inside, columns, mean)
    if m > p:
        mean, cov = mean_r, cov_r
    return RobustFit(list(columns), mean, cov, np.linalg.pinv(cov), it, m)


def fit_table(fit: RobustFit, spark) -> DataFrame:
    rows = []
    for i, a in enumerate(fit.columns):
        for j, b in enumerate(fit.columns):
            rows.append((a, b, float(fit.location[i]), float(fit.covariance[i, j]), float(fit.precision[i, j])))
    return spark.createDataFrame(rows, "feature_a string, feature_b string, location_a double, "
                                       "covariance double, precision double")


def mahalanobis_outliers(df: DataFrame, columns: list[str], share: float = 0.10,
                         fit: RobustFit | None = None) -> DataFrame:
    """``anomaly_score`` = squared robust distance; -1 when it reaches the
    (1 - share) quantile of the training distances."""
    fit = fit or fit_mcd(df, columns)
    scored = df.withColumn("anomaly_score", squared_distance(columns, fit.location, fit.precision))
    cut = scored.agg(F.percentile_approx("anomaly_score", 1.0 - share, QUANTILE_ACCURACY)).first()[0]
    return scored.withColumn("outlier_status", F.when(F.col("anomaly_score") >= F.lit(cut), -1).otherwise(1))


def chi_square_outliers(df: DataFrame, columns: list[str], share: float = 0.10, fit: RobustFit | None = None) -> DataFrame:
    """``anomaly_score`` = squared robust distance; -1 when it reaches ``cutoff``.

    The cut-off is the 1 - ``share`` quantile of the distances that normally
    distributed rows would have, so data without anomalies give few of them.
    """
    fit = fit or fit_mcd(df, columns)
    scored = with_squared_distance(df, columns, fit.location, fit.precision, "anomaly_score")
    return (scored.withColumn("cutoff", F.lit(float(chi2_ppf(1.0 - share, len(columns)))))
                  .withColumn("outlier_status", F.when(F.col("anomaly_score") >= F.col("cutoff"), -1).otherwise(1)))
