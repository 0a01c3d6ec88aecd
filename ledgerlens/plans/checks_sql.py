"""Reference SQL (DuckDB) for quality reports, extracts, rules and model preparation."""

from __future__ import annotations

from ledgerlens.domains import DOMAINS, TRANSFER
from ledgerlens.plans.domains_sql import BUILD_ACTIVITY_FEATURES_SQL, BUILD_BILL_FEATURES_SQL, \
    BUILD_INTERNAL_FEATURES_SQL, BUILD_WITHDRAWAL_FEATURES_SQL
from ledgerlens.plans.transfer_sql import BUILD_TRANSFER_FEATURES_SQL
from ledgerlens.sources.raw_sql import conformed_cte, parsed_time_sql


def _quality(name: str) -> str:
    d = DOMAINS[name]
    return f"""SELECT '{name}' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) - count(DISTINCT id) AS repeated_rows,
  count(DISTINCT id) FILTER (WHERE ({parsed_time_sql(d.time_col)}) IS NULL) AS null_time,
  count(DISTINCT id) FILTER (WHERE account_id IS NULL) AS null_account
FROM {name}"""


TIME_QUALITY_REPORT_SQL = "\nUNION ALL\n".join(_quality(n) for n in DOMAINS)

_CONFORMED = conformed_cte(TRANSFER, "c")
_COLS = ", ".join(TRANSFER.columns)

EXTRACT_TRANSFER_LOOKBACK_SQL = f"""
WITH {_CONFORMED}
SELECT {_COLS} FROM c
WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-12-31' - INTERVAL 180 DAY AND DATE '2024-12-31'
"""

INGEST_FOREIGN_TRANSFERS_SQL = f"""
WITH {_CONFORMED},
e AS (SELECT * FROM c
      WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-12-31' - INTERVAL 180 DAY AND DATE '2024-12-31'),
q AS (SELECT *, coalesce(account_country IS NOT NULL AND account_country <> 'ID', false) AS qual FROM e)
SELECT {_COLS}, CASE WHEN qual THEN rank() OVER (PARTITION BY account_id, CAST(transaction_date AS DATE), qual
                                                 ORDER BY transaction_date) ELSE 0 END AS trx_country
FROM q
"""

INGEST_TRANSFER_FAN_SQL = f"""
WITH {_CONFORMED},
e AS (SELECT * FROM c
      WHERE CAST(transaction_date AS DATE) BETWEEN DATE '2024-12-31' - INTERVAL 180 DAY AND DATE '2024-12-31')
SELECT {_COLS},
  dense_rank() OVER (PARTITION BY account_id, CAST(transaction_date AS DATE)
                     ORDER BY dest_account_id ASC NULLS FIRST) AS dest_acc,
  dense_rank() OVER (PARTITION BY dest_account_id, CAST(transaction_date AS DATE)
                     ORDER BY account_id ASC NULLS FIRST) AS acc
FROM e
"""

DEDUPE_EVENTS_SQL = f"""
WITH {_CONFORMED}
SELECT min(id) AS id, account_id, transaction_date FROM c
WHERE transaction_date IS NOT NULL GROUP BY account_id, transaction_date
"""

MINING_STATUS_SQL = f"""
WITH t AS (SELECT count(*) AS n FROM ({BUILD_TRANSFER_FEATURES_SQL})),
b AS (SELECT count(*) AS n FROM ({BUILD_BILL_FEATURES_SQL})),
w AS (SELECT count(*) AS n FROM ({BUILD_WITHDRAWAL_FEATURES_SQL})),
a AS (SELECT count(*) FILTER (WHERE activity_type_name = 'Activation/Reactivation') AS act,
             count(*) FILTER (WHERE activity_type_name = 'Login') AS log
      FROM ({BUILD_ACTIVITY_FEATURES_SQL})),
i AS (SELECT count(*) AS n FROM ({BUILD_INTERNAL_FEATURES_SQL})),
r AS (
  SELECT 'transfer' AS domain, 'all' AS segment, n AS n_rows, n AS total FROM t
  UNION ALL SELECT 'bill_payment', 'all', n, n FROM b
  UNION ALL SELECT 'cash_withdrawal', 'all', n, n FROM w
  UNION ALL SELECT 'account_activity', 'activation', act, act + log FROM a
  UNION ALL SELECT 'account_activity', 'login', log, act + log FROM a
  UNION ALL SELECT 'internal_txn', 'all', n, n FROM i)
SELECT domain, segment, n_rows,
  CASE WHEN n_rows = 0 THEN 'empty' WHEN total < 100 OR 0.10 * n_rows < 10 THEN 'insufficient'
       ELSE 'ready' END AS status
FROM r
"""


def _canon(expr: str) -> str:
    """Key-order-free text of a rule filter {"value": {column: [operand, operator]}}."""
    return (f"(SELECT string_agg(k || '=' || CAST(json_extract({expr}, '$.value.\"' || k || '\"') AS VARCHAR), ';' "
            f"ORDER BY k) FROM (SELECT unnest(json_keys({expr}, '$.value')) AS k))")


RULE_CONDITIONS_SQL = f"""
WITH rules AS (
  SELECT domain, version, r.idx - 1 AS rule_index, r.rule
  FROM rule_docs, unnest(CAST(json(rule_doc) AS JSON[])) WITH ORDINALITY AS r(rule, idx)),
conds AS (
  SELECT domain, version, rule_index, c.idx - 1 AS position, c.cond
  FROM rules, unnest(CAST(rule AS JSON[])) WITH ORDINALITY AS c(cond, idx)),
flat AS (
  SELECT domain, version, rule_index, position,
    cond->'feature'->>'type' AS rtype, cond->'feature'->>'source_id' AS source,
    cond->'feature'->'params_check'->>'condition' AS condition,
    CAST(cond->'feature'->'params_check'->>'value' AS DOUBLE) AS threshold,
    cond->'feature'->'params_timeseries'->>'unit' AS window_unit,
    CAST(cond->'feature'->'params_timeseries'->>'value' AS INTEGER) AS window_value,
    {_canon("cond->'feature'->'filter'")} AS filt
  FROM conds),
cat AS (SELECT feature, rule_type, source_id, window_unit, window_value, {_canon("json(filter_json)")} AS filt
        FROM feature_catalog)
SELECT f.domain, f.version, CAST(f.rule_index AS INTEGER) AS rule_index, CAST(f.position AS INTEGER) AS position,
  cat.feature, f.condition, f.threshold, f.window_unit, f.window_value
FROM flat f LEFT JOIN cat ON f.rtype = cat.rule_type AND f.source = cat.source_id
  AND f.window_unit = cat.window_unit AND f.window_value = cat.window_value AND f.filt = cat.filt
"""

TRANSFER_MODEL_MATRIX_COLUMNS = [
    "amtratio30d", "amtratio90d", "trx30s", "trx1m", "trx30m", "trx1h", "dest1m", "dest30m", "dest_acc", "acc",
    "inout5m", "inout30m", "inout1h", "ibft_in", "ibft_out", "trx_5k", "trx_10k", "time_0_5", "time_0_3",
    "time_21_0", "velocity"]


def _matrix_select() -> str:
    cols = []
    for c in TRANSFER_MODEL_MATRIX_COLUMNS:
        v = f"coalesce(CAST({c} AS DOUBLE), 0.0)"
        cols.append(f"{v} + 0.001 AS {c}" if c.startswith("inout") else f"{v} AS {c}")
    return ", ".join(cols)


TRANSFER_MODEL_MATRIX_SQL = f"""
WITH f AS ({BUILD_TRANSFER_FEATURES_SQL}),
k AS (SELECT min(id) AS id FROM f WHERE transaction_date IS NOT NULL GROUP BY account_id, transaction_date)
SELECT id, {_matrix_select()} FROM f JOIN k USING (id)
"""

FEATURE_SCALING_SQL = f"""
WITH m AS ({TRANSFER_MODEL_MATRIX_SQL}),
u AS (UNPIVOT m ON {', '.join(TRANSFER_MODEL_MATRIX_COLUMNS)} INTO NAME feature VALUE x),
o AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i + 1})" for i, c in enumerate(TRANSFER_MODEL_MATRIX_COLUMNS))})
      AS o(feature, model_order))
SELECT feature, CAST(model_order AS INTEGER) AS model_order, avg(x) AS mean,
  CASE WHEN stddev_pop(x) = 0 THEN 1.0 ELSE stddev_pop(x) END AS scale
FROM u JOIN o USING (feature) GROUP BY feature, model_order
"""

FEATURE_CORRELATION_SQL = f"""
WITH m AS ({TRANSFER_MODEL_MATRIX_SQL})
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, "
    f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN 'NaN'::DOUBLE "
    f"ELSE greatest(-1.0, least(1.0, covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})))) END AS r FROM m"
    for i, a in enumerate(TRANSFER_MODEL_MATRIX_COLUMNS) for b in TRANSFER_MODEL_MATRIX_COLUMNS[i + 1:])

PRUNE_CORRELATED_SQL = f"""
WITH r AS ({FEATURE_CORRELATION_SQL}),
o AS (SELECT * FROM (VALUES {', '.join(f"('{c}', {i + 1})" for i, c in enumerate(TRANSFER_MODEL_MATRIX_COLUMNS))})
      AS o(feature, model_order)),
w AS (SELECT feature_b AS feature, max(abs(r)) AS m FROM r WHERE NOT isnan(r) GROUP BY feature_b)
SELECT feature, CAST(model_order AS INTEGER) AS model_order, coalesce(m <= 0.8, true) AS kept
FROM o LEFT JOIN w USING (feature)
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH m AS ({TRANSFER_MODEL_MATRIX_SQL})
SELECT id, {', '.join(
    f"({c} - avg({c}) OVER ()) / CASE WHEN stddev_pop({c}) OVER () = 0 THEN 1.0 ELSE stddev_pop({c}) OVER () END AS {c}"
    for c in TRANSFER_MODEL_MATRIX_COLUMNS)}
FROM m
"""

BALANCE_CLOSENESS_SQL = f"""
WITH m AS ({TRANSFER_MODEL_MATRIX_SQL})
SELECT id, {', '.join(f"CASE WHEN inout{w} = 1 THEN 300000.0 ELSE abs(1.0 / ln(inout{w})) END AS closeness{w}"
                      for w in ("5m", "30m", "1h"))}
FROM m
"""

_FEATURE_TABLES = {
    "transfer": (BUILD_TRANSFER_FEATURES_SQL, "transaction_date", [
        "dest_acc", "acc", "ibft_out", "ibft_in", "amtout5m", "amtin5m", "inout5m", "amtout30m", "amtin30m",
        "inout30m", "amtout1h", "amtin1h", "inout1h", "trx_dec", "trx_5k", "trx_10k", "time_0_5", "time_0_3",
        "time_21_0", "trx30s", "trx1m", "dest1m", "trx30m", "dest30m", "trx1h", "velocity", "amtratio30d",
        "amtratio90d"]),
    "bill_payment": (BUILD_BILL_FEATURES_SQL, "transaction_date", [
        "trxdest1m", "trxdest10m", "trxdest1h", "trxdest1d", "timebp_0_5", "timebp_0_3", "timebp_21_0",
        "amtratiobp30d", "amtratiobp90d"]),
    "cash_withdrawal": (BUILD_WITHDRAWAL_FEATURES_SQL, "transaction_date", [
        "trxcw1m", "trxcw5m", "trxcw1h", "trxcw1d", "timecw_0_5", "timecw_0_3", "timecw_21_0", "inoutcw5m",
        "inoutcw30m", "inoutcw1h", "velocitycw"]),
    "account_activity": (BUILD_ACTIVITY_FEATURES_SQL, "activity_date", [
        "accopen1m", "accopen10m", "accopen1h", "accopen1d", "login1m", "login5m", "login1h"]),
    "internal_txn": (BUILD_INTERNAL_FEATURES_SQL, "transaction_date", ["correction"]),
}

_LONG = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS domain, id, feature, value FROM (UNPIVOT (SELECT id, "
    + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in cols)
    + f" FROM ({sql})) ON {', '.join(cols)} INTO NAME feature VALUE value)"
    for d, (sql, _, cols) in _FEATURE_TABLES.items())

_EVENTS = "\nUNION ALL\n".join(
    f"SELECT '{d}' AS domain, id, {t} AS ts, account_id FROM ({sql})" for d, (sql, t, _) in _FEATURE_TABLES.items())

APPLY_RULES_SQL = f"""
WITH conds AS ({RULE_CONDITIONS_SQL}),
n AS (SELECT domain, version, rule_index, count(*) AS n FROM conds GROUP BY ALL),
feats AS ({_LONG}),
held AS (
  SELECT c.domain, c.version, c.rule_index, f.id, count(*) AS k
  FROM conds c JOIN feats f ON c.domain = f.domain AND c.feature = f.feature
  WHERE (c.condition = '>' AND f.value > c.threshold) OR (c.condition = '<=' AND f.value <= c.threshold)
  GROUP BY ALL)
SELECT domain, version, rule_index, id FROM held JOIN n USING (domain, version, rule_index) WHERE k = n
"""

RULE_HIT_SUMMARY_SQL = f"""
WITH hits AS ({APPLY_RULES_SQL}),
ev AS ({_EVENTS})
SELECT h.domain, h.version, h.rule_index, CAST(ev.ts AS DATE) AS day, count(*) AS hits,
       count(DISTINCT ev.account_id) AS accounts
FROM hits h JOIN ev ON h.domain = ev.domain AND h.id = ev.id
GROUP BY ALL
"""
