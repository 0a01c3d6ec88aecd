"""Reference SQL (DuckDB) for the investigators' reports, written as plain joins."""

from __future__ import annotations

from ledgerlens.domains import ACTIVITY, BILL_PAYMENT, INTERNAL, TRANSFER, WITHDRAWAL
from ledgerlens.plans.checks_sql import APPLY_RULES_SQL
from ledgerlens.sources.raw_sql import conformed_cte, with_seconds_cte

_OUT = "SELECT account_id, t, transaction_amount AS {k} FROM {t} WHERE t IS NOT NULL"

PASS_THROUGH_MONEY_SQL = f"""
WITH {with_seconds_cte(TRANSFER, "c")}, {with_seconds_cte(WITHDRAWAL, "w")}, {with_seconds_cte(BILL_PAYMENT, "b")},
outflow AS ({_OUT.format(k="s", t="c")} UNION ALL BY NAME {_OUT.format(k="w", t="w")}
            UNION ALL BY NAME {_OUT.format(k="p", t="b")})
SELECT a.id, a.dest_account_id AS account_id, a.transaction_date, a.transaction_amount AS received,
  coalesce(sum(o.s), 0) AS sent, coalesce(sum(o.w), 0) AS withdrawn, coalesce(sum(o.p), 0) AS paid
FROM c a LEFT JOIN outflow o ON o.account_id = a.dest_account_id AND o.t BETWEEN a.t AND a.t + 3600
WHERE a.dest_account_id IS NOT NULL AND a.t IS NOT NULL
GROUP BY ALL
"""

CORRECTED_TRANSFERS_SQL = f"""
WITH {conformed_cte(TRANSFER, "c")}, {conformed_cte(INTERNAL, "i")}
SELECT i.transaction_id_orig, any_value(o.id) AS transfer_id, any_value(o.account_id) AS account_id,
  any_value(o.transaction_date) AS transfer_time, count(*) AS corrections, count(DISTINCT i.user_id) AS officers,
  min(i.transaction_date) AS first_correction, max(i.transaction_date) AS last_correction
FROM i LEFT JOIN (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY id) = 1) o
  ON o.transaction_id = i.transaction_id_orig
WHERE i.reversal_code IN ('1', '3') AND i.transaction_id_orig IS NOT NULL
GROUP BY i.transaction_id_orig
"""

RULE_VERSION_IMPACT_SQL = f"""
WITH flagged AS (SELECT DISTINCT domain, version, id FROM ({APPLY_RULES_SQL})),
steps AS (SELECT domain, version, lag(version) OVER (PARTITION BY domain ORDER BY version) AS previous_version
          FROM (SELECT DISTINCT domain, version FROM rule_docs))
SELECT domain, version, previous_version,
  (SELECT count(*) FROM flagged f WHERE f.domain = s.domain AND f.version = s.version AND f.id NOT IN
     (SELECT id FROM flagged p WHERE p.domain = s.domain AND p.version = s.previous_version)) AS added,
  (SELECT count(*) FROM flagged f WHERE f.domain = s.domain AND f.version = s.previous_version AND f.id NOT IN
     (SELECT id FROM flagged p WHERE p.domain = s.domain AND p.version = s.version)) AS removed,
  (SELECT count(*) FROM flagged f WHERE f.domain = s.domain AND f.version = s.version AND f.id IN
     (SELECT id FROM flagged p WHERE p.domain = s.domain AND p.version = s.previous_version)) AS kept
FROM steps s WHERE previous_version IS NOT NULL
"""

_PAYMENTS = f"""{with_seconds_cte(TRANSFER, "c")}, {with_seconds_cte(BILL_PAYMENT, "b")},
payment AS (
  SELECT 'transfer' AS domain, id, account_id, dest_account_id AS receiver, transaction_date, transaction_amount, t FROM c
  UNION ALL
  SELECT 'bill_payment', id, account_id, dest_phone_number, transaction_date, transaction_amount, t FROM b)"""

TAKEOVER_PAYMENTS_SQL = f"""
WITH {_PAYMENTS}, {with_seconds_cte(ACTIVITY, "a")},
first_payment AS (
  SELECT * FROM payment WHERE account_id IS NOT NULL AND receiver IS NOT NULL AND t IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY domain, account_id, receiver ORDER BY t) = 1)
SELECT p.domain, p.id, p.account_id, p.receiver, p.transaction_date, p.transaction_amount,
  max(a.{ACTIVITY.time_col}) AS changed_at, count(*) AS changes
FROM first_payment p JOIN a ON a.account_id = p.account_id AND a.t BETWEEN p.t - 86400 AND p.t
WHERE a.activity_type_name IN ('Activation/Reactivation', 'Change PIN', 'Reset Password')
GROUP BY ALL
"""

COLLECTION_EPISODES_SQL = f"""
WITH {_PAYMENTS},
marked AS (
  SELECT *, coalesce(t - lag(t) OVER (PARTITION BY domain, receiver ORDER BY t, id) > 3600, true) AS begins
  FROM payment WHERE receiver IS NOT NULL AND t IS NOT NULL),
numbered AS (SELECT *, count_if(begins) OVER (PARTITION BY domain, receiver ORDER BY t, id) AS episode FROM marked)
SELECT domain, receiver, min(transaction_date) AS start_time, max(transaction_date) AS end_time, count(*) AS payments,
  count(DISTINCT account_id) AS senders, coalesce(sum(transaction_amount), 0) AS amount
FROM numbered GROUP BY domain, receiver, episode HAVING count(DISTINCT account_id) >= 2
"""
