"""Reference SQL (DuckDB) for the conformed event tables.

These statements restate in plain SQL what ``conform`` computes; the test
suite runs them over the same Parquet tables and compares results.
"""

from __future__ import annotations

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, DOMAINS, INTERNAL, TRANSFER, WITHDRAWAL, Domain

_PATTERN = "([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})"


def parsed_time_sql(col: str) -> str:
    """DuckDB expression: the event-time text as a timestamp, or NULL."""
    return (f"CASE WHEN regexp_full_match({col}, '{_PATTERN}') "
            f"AND CAST(substr({col}, 1, 4) AS INTEGER) >= 1 "
            f"AND CAST(regexp_extract({col}, '{_PATTERN}', 4) AS INTEGER) <= 23 "
            f"AND CAST(regexp_extract({col}, '{_PATTERN}', 6) AS INTEGER) <= 59 "
            f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END")


def conformed_select(domain: Domain) -> str:
    cols = ", ".join(f"{parsed_time_sql(c)} AS {c}" if c == domain.time_col else c
                     for c in domain.columns)
    return f"SELECT DISTINCT ON (id) {cols} FROM {domain.name}"


def conformed_cte(domain: Domain, alias: str | None = None) -> str:
    """``alias AS (conformed rows)`` for a WITH clause."""
    return f"{alias or 'c_' + domain.name} AS ({conformed_select(domain)})"


CONFORM_TRANSFER_SQL = conformed_select(TRANSFER)
CONFORM_BILL_PAYMENT_SQL = conformed_select(BILL_PAYMENT)
CONFORM_WITHDRAWAL_SQL = conformed_select(WITHDRAWAL)
CONFORM_ACTIVITY_SQL = conformed_select(ACTIVITY)
CONFORM_INTERNAL_SQL = conformed_select(INTERNAL)



def with_seconds_cte(domain: Domain, alias: str = "c") -> str:
    """CTEs yielding ``alias``: the conformed rows plus ``t``, event time in epoch seconds."""
    return (f"{conformed_cte(domain, alias + '0')}, "
            f"{alias} AS (SELECT *, date_diff('second', TIMESTAMP '1970-01-01 00:00:00', "
            f"{domain.time_col}) AS t FROM {alias}0)")


# The conformed transfers with an integer second axis, for feature statements.
TRANSFER_WITH_SECONDS = with_seconds_cte(TRANSFER)

__all__ = ["DOMAINS", "conformed_cte", "conformed_select", "parsed_time_sql"]
