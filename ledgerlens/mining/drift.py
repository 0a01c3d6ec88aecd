"""How far the distribution of a measure moves from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# Values are counted in this many stretches per measure, so that no task sorts all of a measure.
STRETCHES = 64


def _stretch(value: Column, edges: Column) -> Column:
    return F.size(F.filter(edges, lambda e: e < value))


def monthly_shift(values: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` and month: n_rows, n_values, mean and shift.

    ``values`` has the keys, ``month`` (its first day) and ``value`` (double).
    ``shift`` is the largest gap between the shares of values up to any x in the
    month and in the calendar month before (the Kolmogorov-Smirnov statistic);
    it is NULL unless both months have values.
    """
    months = values.groupBy(*keys, "month").agg(
        F.count("*").alias("n_rows"), F.count("value").alias("n_values"), F.avg("value").alias("mean"))
    counts = values.where(F.col("value").isNotNull()).groupBy(*keys, "month", "value").count().checkpoint()

    # The edges only balance the stretches: any increasing edges give the same result.
    share = [i / STRETCHES for i in range(1, STRETCHES)]
    edges = counts.groupBy(*keys).agg(F.percentile_approx("value", share, 1000).alias("edges"))
    placed = counts.join(edges, keys).withColumn("stretch", _stretch(F.col("value"), F.col("edges"))).drop("edges")
    # Each count speaks for its own month and, as what came before, for the next one.
    zero = F.lit(0).cast("long")
    both = (placed.withColumns({"now": F.col("count"), "before": zero})
                  .unionByName(placed.withColumns({"month": F.add_months("month", 1), "now": zero, "before": F.col("count")})))
    steps = both.groupBy(*keys, "month", "stretch", "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    stretches = steps.groupBy(*keys, "month", "stretch").agg(F.sum("now").alias("_now"), F.sum("before").alias("_before"))
    month = Window.partitionBy(*keys, "month")
    below = month.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = stretches.select(*keys, "month", "stretch", *[
        F.coalesce(F.sum(c).over(below), zero).alias(f"{c}_below") for c in ("_now", "_before")], *[
        F.sum(c).over(month).alias(f"{c}_all") for c in ("_now", "_before")])
    upto = Window.partitionBy(*keys, "month", "stretch").orderBy("value")
    gap = F.abs(F.try_divide(F.col("_now_below") + F.sum("now").over(upto), F.col("_now_all"))
                - F.try_divide(F.col("_before_below") + F.sum("before").over(upto), F.col("_before_all")))
    shifts = (steps.join(carried, [*keys, "month", "stretch"]).select(*keys, "month", gap.alias("gap"))
                   .groupBy(*keys, "month").agg(F.max("gap").alias("shift")))
    return months.join(shifts, [*keys, "month"], "left").select(*keys, "month", "n_rows", "n_values", "mean", "shift")
