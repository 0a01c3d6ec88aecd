"""Closed trailing-window aggregates per entity: counts, sums, distinct counts, latest times.

A row at time t sees every row of its key with a time in [t - w, t], itself
and all ties included.  A window's total is the running total up to the row's
time less the running total of what has left the window by then, so the work
grows with the number of rows and not with the rows in a window.

Rows are shuffled by (key, time slot); a row whose time lies within the longest
window of the next slot is also copied there as history.  A busy key is thus
spread over several tasks a day, and every total is complete in one of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.functions.time import HOUR
from ledgerlens.operators.axes import DAYCOL, SEC

COUNT, SUM, DISTINCT, LATEST = "count", "sum", "distinct", "latest"
COUNT_KINDS = (COUNT, SUM, DISTINCT)
# Shortest time slot; with windows of an hour a sixth of the rows is copied.
MIN_SLOT = 6 * HOUR


@dataclass(frozen=True)
class Trailing:
    """One output column: ``kind`` of ``value`` over the last ``seconds``.

    COUNT takes no value; LATEST takes none and gives the last row's ``_sec``.

    ``where`` names a boolean column; only rows where it is true are
    aggregated (the current row included only if it qualifies itself).
    """

    name: str
    seconds: int
    kind: str = COUNT
    value: str | None = None
    where: str | None = None

    def counted(self) -> Column:
        """The value a row brings in; NULL where it brings none."""
        value = F.lit(1) if self.kind in (COUNT, LATEST) else F.col(self.value)
        return F.when(F.col(self.where), value) if self.where else value


def _live(rows: DataFrame, specs: list[Trailing], group: list[str]) -> tuple[DataFrame, dict]:
    """Add, per counted value, the times at which the row's value occurred before and occurs next."""
    times, cols = {}, {}
    for s in specs:
        if s.kind == DISTINCT and (s.value, s.where) not in times:
            i = len(times)
            times[s.value, s.where] = f"_before{i}", f"_after{i}"
            same = Window.partitionBy(*group, s.counted()).orderBy(SEC)
            cols |= {f"_before{i}": F.lag(SEC).over(same), f"_after{i}": F.lead(SEC).over(same)}
    return rows.withColumns(cols) if cols else rows, times


def _total(spec: Trailing, times: dict, order) -> Column:
    """The spec's aggregate, from the running totals at the row's time and just before its window."""
    value = spec.counted()
    upto = order.rangeBetween(Window.unboundedPreceding, 0)
    gone = order.rangeBetween(Window.unboundedPreceding, -spec.seconds - 1)

    def total(enters: Column, leaves: Column | None = None) -> Column:
        return F.sum(enters).over(upto) - F.coalesce(F.sum(enters if leaves is None else leaves).over(gone), F.lit(0))

    one = F.when(value.isNotNull(), F.lit(1))
    if spec.kind == COUNT:
        return F.coalesce(total(one), F.lit(0))
    if spec.kind == LATEST:
        latest = F.max(F.when(value.isNotNull(), F.col(SEC))).over(upto)
        return F.when(latest >= F.col(SEC) - spec.seconds, latest)
    if spec.kind == DISTINCT:
        # A value is live from an occurrence without a recent one before it to one without a next in time.
        before, after = map(F.col, times[spec.value, spec.where])
        return F.coalesce(total(F.when(before.isNull() | (before < F.col(SEC) - spec.seconds), one),
                                F.when(after.isNull() | (after > F.col(SEC) + spec.seconds), one)), F.lit(0))
    # Whole units and fractions are summed apart: a large amount that leaves then takes no digits of small ones along.
    value = F.when(F.abs(value.cast("double")) < float("inf"), value.cast("double"))
    fraction = value % 1.0
    return F.when(total(F.when(value.isNotNull(), F.lit(1))) > 0, total(value - fraction) + total(fraction))


def trailing(df: DataFrame, key: str, specs: list[Trailing]) -> DataFrame:
    """Append one column per spec; rows with NULL key or time get 0 (counts) or NULL (sums, latest times).

    ``df`` must carry the ``_sec``/``_day`` axes.  Sums leave out NaN and infinite values.
    """
    if unknown := {s.kind for s in specs} - {*COUNT_KINDS, LATEST}:
        raise ValueError(f"unknown trailing aggregates {sorted(unknown)}")
    longest = max(s.seconds for s in specs)
    slot = max(longest, MIN_SLOT)
    valid = F.col(key).isNotNull() & F.col(SEC).isNotNull()
    home = F.floor(F.col(SEC) / slot)
    # Rows that see nothing are spread by what they have of both.
    slots = F.when(valid, F.sequence(home, F.floor((F.col(SEC) + longest) / slot))).otherwise(
        F.array(F.xxhash64(key, SEC)))
    # History needs no more than the totals read; the rest of a row travels as one value.
    used = sorted({SEC, key, *(c for s in specs for c in (s.value, s.where) if c)})
    rest = [c for c in df.columns if c not in used]
    # A fixed number of tasks: they hold far more than the size of the shuffled rows tells.
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = (df.withColumn("_b", F.explode(slots)).withColumn("_home", ~valid | (F.col("_b") == home))
              .select(*used, "_b", "_home", F.when(F.col("_home"), F.struct(*rest)).alias("_rest"))
              .repartition(tasks, F.col(key), F.col("_b")))
    rows, times = _live(rows, specs, [key, "_b"])
    order = Window.partitionBy(key, "_b").orderBy(SEC)
    seen = rows.withColumns({s.name: _total(s, times, order) for s in specs}).where("_home")
    return seen.select(*[F.col(c) if c in used else F.col("_rest")[c].alias(c) for c in df.columns if c != DAYCOL],
                       F.col("_rest")[DAYCOL].alias(DAYCOL), *[
        F.when(valid, F.col(s.name)).alias(s.name) if s.kind in (SUM, LATEST)
        else F.when(valid, F.col(s.name)).otherwise(F.lit(0)).cast("long").alias(s.name) for s in specs])
