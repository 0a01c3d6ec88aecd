"""Guarded reads of small tables to the Spark driver."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Configuration tables (product lists, rule documents, the feature catalog) and
# summaries bounded by the calendar are small; reading one to the Spark driver is
# refused beyond this many rows.
MAX_CONFIG_ROWS = 100_000


def collect_config(df: DataFrame, what: str) -> list:
    """Rows of a small table, refusing one that is not small."""
    rows = df.limit(MAX_CONFIG_ROWS + 1).collect()
    if len(rows) > MAX_CONFIG_ROWS:
        raise ValueError(f"{what} has more than {MAX_CONFIG_ROWS} rows; it is not a small table")
    return rows
