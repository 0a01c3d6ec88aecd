"""Division helpers that never throw."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def ratio_or(num: Column, den: Column, default: float) -> Column:
    """``num / den``, or ``default`` when the quotient is NULL or den is 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(default))
