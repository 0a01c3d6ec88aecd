"""Previous event per entity, and distance, time and speed since it.

Rows of a key are ordered by (time, id) with unknown times first.  The lag is
taken inside (key, day) partitions; the first row of each day takes the last
row of the key's previous active day from a small (key, day) summary, so the
ordering is exact across days without shuffling a whole key into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.functions.geo import great_circle_km, speed_kmh
from ledgerlens.operators.axes import DAYCOL, SEC


def previous_event(df: DataFrame, key: str, cols: list[str], prefix: str = "prev_",
                   source: DataFrame | None = None) -> DataFrame:
    """Append ``prev_<c>`` for each column and ``prev_sec``; NULL for a key's first row.

    Rows with a NULL key have no previous event.  ``source`` (default ``df``)
    holds the same rows and feeds the per-day summary, so a long chain of
    operators in front of ``df`` is not evaluated twice.
    """
    carried = [SEC] + list(cols)
    order = [F.col(SEC).asc_nulls_first(), F.col("id").asc()]
    w = Window.partitionBy(F.col(key), F.col(DAYCOL)).orderBy(*order)
    with_lag = df.withColumns({f"_lag_{c}": F.lag(F.col(c)).over(w) for c in carried}) \
                 .withColumn("_rn", F.row_number().over(w))

    # Last row of every (key, day), then the previous active day's last row.
    last = ((source if source is not None else df).where(F.col(key).isNotNull())
              .groupBy(key, DAYCOL)
              .agg(F.max_by(F.struct(*[F.col(c) for c in carried]),
                            F.struct(F.col(SEC), F.col("id"))).alias("_last")))
    by_day = Window.partitionBy(key).orderBy(DAYCOL)
    carry = last.select(F.col(key).alias("_ck"), F.col(DAYCOL).alias("_cd"),
                        F.lag("_last").over(by_day).alias("_prev"))
    joined = with_lag.join(carry, (F.col(key) == F.col("_ck")) & (F.col(DAYCOL) == F.col("_cd")), "left")

    outs = {}
    for c in carried:
        from_day_before = F.col("_prev").getField(c)
        value = F.when(F.col("_rn") == 1, from_day_before).otherwise(F.col(f"_lag_{c}"))
        outs[f"{prefix}{c.lstrip('_')}"] = F.when(F.col(key).isNotNull(), value)
    return (joined.withColumns(outs)
                  .drop("_ck", "_cd", "_prev", "_rn", *[f"_lag_{c}" for c in carried]))


def travel(df: DataFrame, key: str, lat: str, lon: str, distance: str = "distance",
           hours: str = "hours", speed: str | None = None, source: DataFrame | None = None) -> DataFrame:
    """Great-circle km and hours since the key's previous event, and optionally km/h."""
    prev = previous_event(df, key, [lat, lon], source=source)
    dist = great_circle_km(F.col(f"prev_{lat}"), F.col(f"prev_{lon}"), F.col(lat), F.col(lon))
    hrs = (F.col(SEC) - F.col("prev_sec")) / F.lit(3600.0)
    out = prev.withColumn(distance, dist).withColumn(hours, hrs)
    if speed:
        out = out.withColumn(speed, speed_kmh(F.col(distance), F.col(hours)))
    return out.drop(f"prev_{lat}", f"prev_{lon}", "prev_sec")
