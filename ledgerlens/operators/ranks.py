"""Day-level ranks: conditional RANK by time and DENSE_RANK of a text value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.operators.axes import DAYCOL, NULL_DAY, SEC
from ledgerlens.collect import collect_config


def _month(day: Column) -> Column:
    return F.when(day != F.lit(NULL_DAY), F.month(F.date_from_unix_date(day.cast("int"))))


def conditional_rank(df: DataFrame, key: str, flags: dict[str, Column], period: str = "day",
                     source: DataFrame | None = None) -> DataFrame:
    """For each output name, RANK by time among qualifying rows of its group; others get 0.

    Ties share a rank and the next rank skips.  ``period='day'`` groups by
    (key, calendar day).  ``period='month'`` groups by (key, month of year)
    with all years pooled: the rank is computed inside (key, day) and the
    number of qualifying rows on earlier days of the same month-of-year group
    is added from a small (key, day) summary, so no partition ever holds a
    whole month of a hot key.  ``source`` (default ``df``) feeds that summary.
    """
    # One window specification for every flag: the rank of a qualifying row is one plus the
    # qualifying rows strictly earlier in its group, so all flags share a single sort.
    # A partition of unknown times holds only unknown times, and those all tie at rank 1.
    earlier = Window.partitionBy(F.col(key), F.col(DAYCOL)).orderBy(F.col(SEC)) \
                    .rangeBetween(Window.unboundedPreceding, -1)
    outs = {}
    for name, cond in flags.items():
        q = F.coalesce(cond, F.lit(False))
        before = F.count(F.when(q, F.lit(1))).over(earlier)
        outs[name] = F.when(q, F.when(F.col(SEC).isNull(), F.lit(1)).otherwise(before + 1)) \
                      .otherwise(F.lit(0)).cast("long")
    ranked = df.withColumns(outs)

    if period == "month":
        src = source if source is not None else df
        per_day = (src.groupBy(key, DAYCOL)
                      .agg(*[F.count(F.when(F.coalesce(c, F.lit(False)), 1)).alias(f"_n_{n}")
                             for n, c in flags.items()]))
        earlier = Window.partitionBy(F.col(key), _month(F.col(DAYCOL))).orderBy(DAYCOL) \
                        .rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_day.select(F.col(key).alias("_ok"), F.col(DAYCOL).alias("_od"), *[
            F.coalesce(F.sum(f"_n_{n}").over(earlier), F.lit(0)).alias(f"_o_{n}") for n in flags])
        # Offsets join on (key, day), the partitioning the ranks already have.  NULL keys form
        # one group of their own; their offsets (one per calendar day at most) are applied as
        # a literal day -> offset map instead of a null-safe join that would reshuffle the rows.
        null_rows = collect_config(offsets.where(F.col("_ok").isNull()).drop("_ok"), "days without a key")
        cond = (F.col(key) == F.col("_ok")) & (F.col(DAYCOL) == F.col("_od"))
        ranked = ranked.join(offsets.where(F.col("_ok").isNotNull()), on=cond, how="left").drop("_ok", "_od")
        fixes = {}
        for n in flags:
            pairs = [x for r in null_rows if r[f"_o_{n}"] for x in (F.lit(r["_od"]), F.lit(r[f"_o_{n}"]))]
            from_null = F.create_map(*pairs)[F.col(DAYCOL)] if pairs else F.lit(None)
            off = F.coalesce(F.col(f"_o_{n}"), F.when(F.col(key).isNull(), from_null), F.lit(0))
            fixes[n] = F.when(F.col(n) > 0, F.col(n) + off).otherwise(F.col(n))
        ranked = ranked.withColumns(fixes)
        ranked = ranked.drop(*[f"_o_{n}" for n in flags])
    elif period != "day":
        raise ValueError(f"unknown rank period {period!r}")
    return ranked


def daily_dense_rank(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """DENSE_RANK of ``value`` in byte order, NULL first, within (key, day)."""
    w = Window.partitionBy(F.col(key), F.col(DAYCOL)).orderBy(F.col(value).asc_nulls_first())
    return df.withColumn(out, F.dense_rank().over(w).cast("long"))
