"""Reference SQL (DuckDB) for bill-payment, withdrawal, activity and internal features."""

from __future__ import annotations

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, INTERNAL, TRANSFER, WITHDRAWAL
from ledgerlens.plans.transfer_sql import _hour_bands, travel_sql
from ledgerlens.sources.raw_sql import conformed_cte, with_seconds_cte

_BILL = with_seconds_cte(BILL_PAYMENT)
_CW = with_seconds_cte(WITHDRAWAL)
_ACT = with_seconds_cte(ACTIVITY)
_LISTED = "(SELECT transaction_type_name FROM product_scope WHERE phone_segment)"

BILL_DESTINATION_COUNTS_SQL = f"""
WITH {_BILL},
l AS (SELECT * FROM c WHERE transaction_type_name IN {_LISTED})
SELECT a.id,
  count(b.id) FILTER (WHERE b.t >= a.t - 60) AS trxdest1m,
  count(b.id) FILTER (WHERE b.t >= a.t - 600) AS trxdest10m,
  count(b.id) FILTER (WHERE b.t >= a.t - 3600) AS trxdest1h,
  count(b.id) AS trxdest1d
FROM l a LEFT JOIN l b ON a.dest_phone_number = b.dest_phone_number AND b.t BETWEEN a.t - 86400 AND a.t
GROUP BY a.id
"""

BILL_HOURS_SQL = _hour_bands("account_id", "timebp", _BILL)

BILL_AMOUNT_RATIO_SQL = f"""
WITH {_BILL},
p30 AS (SELECT a.account_id, avg(b.transaction_amount) AS m FROM c a JOIN c b
        ON a.account_id = b.account_id AND b.t BETWEEN a.t - 30 * 86400 AND a.t GROUP BY a.account_id),
p90 AS (SELECT a.account_id, avg(b.transaction_amount) AS m FROM c a JOIN c b
        ON a.account_id = b.account_id AND b.t BETWEEN a.t - 90 * 86400 AND a.t GROUP BY a.account_id)
SELECT c.id, p30.m AS avgamtbp30d,
  coalesce(CASE WHEN p30.m <> 0 THEN c.transaction_amount / p30.m END, 1) AS amtratiobp30d,
  p90.m AS avgamtbp90d,
  coalesce(CASE WHEN p90.m <> 0 THEN c.transaction_amount / p90.m END, 1) AS amtratiobp90d
FROM c LEFT JOIN p30 ON c.account_id = p30.account_id LEFT JOIN p90 ON c.account_id = p90.account_id
"""

_BILL_COLS = ", ".join(f"c.{x}" for x in BILL_PAYMENT.columns)
BUILD_BILL_FEATURES_SQL = f"""
WITH {_BILL}
SELECT {_BILL_COLS}, d.trxdest1m, d.trxdest10m, d.trxdest1h, d.trxdest1d,
       h.timebp_0_5, h.timebp_0_3, h.timebp_21_0, r.amtratiobp30d, r.amtratiobp90d
FROM c JOIN ({BILL_DESTINATION_COUNTS_SQL}) d USING (id)
       JOIN ({BILL_HOURS_SQL}) h USING (id)
       JOIN ({BILL_AMOUNT_RATIO_SQL}) r USING (id)
WHERE d.trxdest1m IS NOT NULL AND h.timebp_0_5 IS NOT NULL AND r.amtratiobp30d IS NOT NULL
  AND r.amtratiobp90d IS NOT NULL
"""

WITHDRAWAL_COUNTS_SQL = f"""
WITH {_CW}
SELECT a.id,
  count(b.id) FILTER (WHERE b.t >= a.t - 60) AS trxcw1m,
  count(b.id) FILTER (WHERE b.t >= a.t - 300) AS trxcw5m,
  count(b.id) FILTER (WHERE b.t >= a.t - 3600) AS trxcw1h,
  count(b.id) AS trxcw1d
FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 86400 AND a.t
GROUP BY a.id
"""

WITHDRAWAL_AMOUNTS_SQL = f"""
WITH {_CW}
SELECT a.id,
  sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 60) AS amt1m,
  sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 300) AS amt5m,
  sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 3600) AS amt1h,
  sum(b.transaction_amount) AS amt1d
FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 86400 AND a.t
GROUP BY a.id
"""

WITHDRAWAL_HOURS_SQL = _hour_bands("account_id", "timecw", _CW)

CASH_OUT_RATIO_SQL = f"""
WITH {_CW}, {with_seconds_cte(TRANSFER, 'tr')},
outs AS (
  SELECT a.id,
    sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 300) AS o5,
    sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 1800) AS o30,
    sum(b.transaction_amount) AS o60
  FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 3600 AND a.t
  GROUP BY a.id),
ins AS (
  SELECT a.id,
    sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 300) AS i5,
    sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 1800) AS i30,
    sum(b.transaction_amount) AS i60
  FROM c a LEFT JOIN tr b ON a.account_id = b.dest_account_id AND b.t BETWEEN a.t - 3600 AND a.t
  GROUP BY a.id)
SELECT id,
  CASE WHEN i5 IS NULL THEN 0 WHEN i5 = 0 THEN NULL ELSE o5 / i5 END AS inoutcw5m,
  CASE WHEN i30 IS NULL THEN 0 WHEN i30 = 0 THEN NULL ELSE o30 / i30 END AS inoutcw30m,
  CASE WHEN i60 IS NULL THEN 0 WHEN i60 = 0 THEN NULL ELSE o60 / i60 END AS inoutcw1h
FROM outs JOIN ins USING (id)
"""

_SPEED = "CASE WHEN distance IS NULL OR hours IS NULL THEN 0.0 WHEN hours = 0 THEN 10000.0 ELSE distance / hours END"
WITHDRAWAL_SPEED_SQL = travel_sql(_CW, "account_id", "cust_lat", "cust_lon", "transaction_date",
                                  f"{_SPEED} AS velocitycw")

_CW_COLS = ", ".join(f"c.{x}" for x in WITHDRAWAL.columns)
BUILD_WITHDRAWAL_FEATURES_SQL = f"""
WITH {_CW}
SELECT {_CW_COLS}, n.trxcw1m, n.trxcw5m, n.trxcw1h, n.trxcw1d, h.timecw_0_5, h.timecw_0_3, h.timecw_21_0,
       r.inoutcw5m, r.inoutcw30m, r.inoutcw1h, v.velocitycw
FROM c JOIN ({WITHDRAWAL_COUNTS_SQL}) n USING (id)
       JOIN ({WITHDRAWAL_HOURS_SQL}) h USING (id)
       JOIN ({CASH_OUT_RATIO_SQL}) r USING (id)
       JOIN ({WITHDRAWAL_SPEED_SQL}) v USING (id)
WHERE r.inoutcw5m IS NOT NULL AND r.inoutcw30m IS NOT NULL AND r.inoutcw1h IS NOT NULL
  AND v.velocitycw IS NOT NULL
"""

_ACTIVATIONS = ("activity_type_name = 'Activation/Reactivation' AND activity_channel IN ('6017', 'mobile')")
_LOGINS = "activity_type_name = 'Login' AND activity_channel IN ('6017', 'mobile')"

ACTIVATION_PHONES_SQL = f"""
WITH {_ACT},
s AS (SELECT * FROM c WHERE {_ACTIVATIONS})
SELECT a.id,
  count(DISTINCT b.phone_number) FILTER (WHERE b.t >= a.t - 60) AS accopen1m,
  count(DISTINCT b.phone_number) FILTER (WHERE b.t >= a.t - 600) AS accopen10m,
  count(DISTINCT b.phone_number) FILTER (WHERE b.t >= a.t - 3600) AS accopen1h,
  count(DISTINCT b.phone_number) AS accopen1d
FROM s a LEFT JOIN s b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 86400 AND a.t
GROUP BY a.id
"""

LOGIN_COUNTS_SQL = f"""
WITH {_ACT},
s AS (SELECT * FROM c WHERE {_LOGINS})
SELECT a.id,
  count(b.id) FILTER (WHERE b.t >= a.t - 60) AS login1m,
  count(b.id) FILTER (WHERE b.t >= a.t - 300) AS login5m,
  count(b.id) AS login1h
FROM s a LEFT JOIN s b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 3600 AND a.t
GROUP BY a.id
"""

ACTIVITY_SPEED_SQL = travel_sql(_ACT, "account_id", "activity_lat", "activity_lon", "activity_date",
                                f"{_SPEED} AS velocityact")

_ACT_COLS = ", ".join(f"c.{x}" for x in ACTIVITY.columns)
BUILD_ACTIVITY_FEATURES_SQL = f"""
WITH {_ACT}
SELECT {_ACT_COLS}, p.accopen1m, p.accopen10m, p.accopen1h, p.accopen1d,
       0::BIGINT AS login1m, 0::BIGINT AS login5m, 0::BIGINT AS login1h
FROM c JOIN ({ACTIVATION_PHONES_SQL}) p USING (id)
UNION ALL
SELECT {_ACT_COLS}, 0::BIGINT, 0::BIGINT, 0::BIGINT, 0::BIGINT, l.login1m, l.login5m, l.login1h
FROM c JOIN ({LOGIN_COUNTS_SQL}) l USING (id)
"""

INTERNAL_CORRECTIONS_SQL = f"""
WITH {conformed_cte(INTERNAL, 'c')}
SELECT id, dense_rank() OVER (PARTITION BY user_id, CAST(transaction_date AS DATE)
                              ORDER BY transaction_id_orig ASC NULLS FIRST) AS correction
FROM c WHERE reversal_code IN ('1', '3')
"""

_INT_COLS = ", ".join(f"c.{x}" for x in INTERNAL.columns)
BUILD_INTERNAL_FEATURES_SQL = f"""
WITH {conformed_cte(INTERNAL, 'c')}
SELECT {_INT_COLS}, r.correction FROM c JOIN ({INTERNAL_CORRECTIONS_SQL}) r USING (id)
"""
