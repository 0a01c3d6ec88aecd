"""Trailing sums over whole-day windows (30, 60, 90 days) in linear time.

Spark re-aggregates a sliding frame for every row, which is quadratic in a
dense key over a 90-day frame.  Instead a row's window [t - W days, t] on day
D is split into three exact parts:

* the rows of day D up to t (a running sum inside the (key, day) partition),
* the whole days D-W+1 .. D-1 (a range window over a small (key, day) table),
* the rows of day D-W at or after t - W days (day D-W copied into bucket D
  with its time shifted by W days; that day's total less the running sum of
  the rows strictly before t gives them).

Every partition holds at most the rows of one key on two days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.time import DAY
from ledgerlens.operators.axes import DAYCOL, SEC


def trailing_days(df: DataFrame, key: str, value: str, days: list[int],
                  source: DataFrame | None = None) -> DataFrame:
    """Append ``_s<W>`` (sum of non-NULL ``value``) and ``_n<W>`` (their count) per W.

    Both are NULL for rows with a NULL key or time.  ``source`` (default
    ``df``) holds the same rows and feeds the copies and the day summary.
    """
    src = source if source is not None else df
    valid = F.col(key).isNotNull() & F.col(SEC).isNotNull()
    base = [c for c in df.columns if c != DAYCOL]
    prim = df.select(*base, F.col(DAYCOL).alias("_b"), F.lit(0).alias("_kind"),
                     F.col(SEC).alias("_t"), F.col(value).alias("_v"))
    parts = [prim]
    for w in days:
        parts.append(src.where(valid).select(
            F.col(key), (F.col(DAYCOL) + F.lit(w)).alias("_b"), F.lit(w).alias("_kind"),
            (F.col(SEC) + F.lit(w * DAY)).alias("_t"), F.col(value).alias("_v")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)

    part = Window.partitionBy(F.col(key), F.col("_b")).orderBy(F.col("_t"))
    upto = part.rangeBetween(Window.unboundedPreceding, 0)
    before = part.rangeBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(F.col(key), F.col("_b"))
    own = (F.col("_kind") == 0) & valid
    cols = {"_run_s": F.sum(F.when(own, F.col("_v"))).over(upto),
            "_run_n": F.count(F.when(own, F.col("_v"))).over(upto)}
    for w in days:
        # What is still to come at a row's time: the whole day less what has passed.
        edge = F.when(F.col("_kind") == w, F.col("_v"))
        left = F.count(edge).over(whole) - F.count(edge).over(before)
        cols[f"_edge_n{w}"] = left
        cols[f"_edge_s{w}"] = F.when(left > 0, F.sum(edge).over(whole) - F.coalesce(F.sum(edge).over(before), F.lit(0)))
    windowed = (rows.withColumns(cols).where(F.col("_kind") == 0)
                    .drop("_kind", "_t", "_v").withColumnRenamed("_b", DAYCOL))

    # Whole days strictly between, from a (key, day) summary.
    per_day = (src.where(valid).groupBy(key, DAYCOL)
                 .agg(F.sum(value).alias("_ds"), F.count(value).alias("_dn")))
    mids = []
    for w in days:
        between = Window.partitionBy(key).orderBy(DAYCOL).rangeBetween(-(w - 1), -1)
        mids += [F.sum("_ds").over(between).alias(f"_mid_s{w}"),
                 F.sum("_dn").over(between).alias(f"_mid_n{w}")]
    mid = per_day.select(F.col(key).alias("_mk"), F.col(DAYCOL).alias("_md"), *mids)
    joined = windowed.join(mid, (F.col(key) == F.col("_mk")) & (F.col(DAYCOL) == F.col("_md")), "left")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    outs = {}
    for w in days:
        outs[f"_s{w}"] = F.when(valid, z("_run_s") + z(f"_edge_s{w}") + z(f"_mid_s{w}"))
        outs[f"_n{w}"] = F.when(valid, z("_run_n") + z(f"_edge_n{w}") + z(f"_mid_n{w}"))
    drop = ["_mk", "_md", "_run_s", "_run_n"] + [f"_{p}{k}{w}" for w in days
                                                 for p in ("edge_", "mid_") for k in ("s", "n")]
    return joined.withColumns(outs).drop(*drop)


def pooled_mean(df: DataFrame, key: str, value: str, days: list[int],
                source: DataFrame | None = None) -> DataFrame:
    """Append ``_avg<W>``: one value per key, the mean of ``value`` over all
    (row, trailing row) pairs within W days, later rows of the key included.

    Every row of the key gets it, rows without a time too; NULL keys get NULL.
    """
    sums = trailing_days(df, key, value, days, source)
    per_day = sums.groupBy(key, DAYCOL).agg(
        *[F.sum(f"_s{w}").alias(f"_ts{w}") for w in days],
        *[F.sum(f"_n{w}").alias(f"_tn{w}") for w in days])
    whole = Window.partitionBy(key)
    totals = per_day.where(F.col(key).isNotNull()).select(
        F.col(key).alias("_pk"), F.col(DAYCOL).alias("_pd"),
        *[F.try_divide(F.sum(f"_ts{w}").over(whole), F.sum(f"_tn{w}").over(whole)).alias(f"_avg{w}")
          for w in days])
    out = sums.join(totals, (F.col(key) == F.col("_pk")) & (F.col(DAYCOL) == F.col("_pd")), "left")
    return out.drop("_pk", "_pd", *[f"_s{w}" for w in days], *[f"_n{w}" for w in days])
