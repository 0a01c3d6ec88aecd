"""Reference SQL (DuckDB) for the transfer features, written as self joins.

The library computes these with window operators; the statements below use
plain range joins instead, so a comparison checks the two independently.
"""

from __future__ import annotations

from ledgerlens.sources.raw_sql import TRANSFER_WITH_SECONDS as _C

TRANSFER_COUNTS_SQL = f"""
WITH {_C}
SELECT a.id,
  count(b.id) FILTER (WHERE b.t >= a.t - 30) AS trx30s,
  count(b.id) FILTER (WHERE b.t >= a.t - 60) AS trx1m,
  count(b.id) FILTER (WHERE b.t >= a.t - 1800) AS trx30m,
  count(b.id) AS trx1h
FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 3600 AND a.t
GROUP BY a.id
"""

TRANSFER_DESTINATIONS_SQL = f"""
WITH {_C}
SELECT a.id,
  count(DISTINCT b.dest_account_id) FILTER (WHERE b.t >= a.t - 60) AS dest1m,
  count(DISTINCT b.dest_account_id) AS dest30m
FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 1800 AND a.t
GROUP BY a.id
"""

TRANSFER_AMOUNTS_SQL = f"""
WITH {_C}
SELECT a.id,
  sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 30) AS amt30s,
  sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 60) AS amt1m,
  sum(b.transaction_amount) FILTER (WHERE b.t >= a.t - 1800) AS amt30m,
  sum(b.transaction_amount) AS amt1h
FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 3600 AND a.t
GROUP BY a.id
"""

BURST_TRANSFERS_SQL = f"""
WITH {_C},
counts AS (
  SELECT a.id,
    count(b.id) FILTER (WHERE b.t >= a.t - 30) AS trx30s,
    count(b.id) AS trx1m,
    count(DISTINCT b.dest_account_id) AS dest1m
  FROM c a JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 60 AND a.t
  GROUP BY a.id)
SELECT c.id, c.account_id, c.transaction_date, c.transaction_amount, c.dest_account_id,
       counts.trx30s, counts.trx1m, counts.dest1m
FROM c JOIN counts USING (id) WHERE counts.trx30s > 1
"""

TRANSFER_FLOW_SQL = f"""
WITH {_C},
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
  FROM c a LEFT JOIN c b ON a.account_id = b.dest_account_id AND b.t BETWEEN a.t - 3600 AND a.t
  GROUP BY a.id)
SELECT id,
  o5 AS amtout5m, coalesce(i5, 0) AS amtin5m,
  CASE WHEN i5 IS NULL THEN 0 WHEN i5 = 0 THEN NULL ELSE o5 / i5 END AS inout5m,
  o30 AS amtout30m, coalesce(i30, 0) AS amtin30m,
  CASE WHEN i30 IS NULL THEN 0 WHEN i30 = 0 THEN NULL ELSE o30 / i30 END AS inout30m,
  o60 AS amtout1h, coalesce(i60, 0) AS amtin1h,
  CASE WHEN i60 IS NULL THEN 0 WHEN i60 = 0 THEN NULL ELSE o60 / i60 END AS inout1h
FROM outs JOIN ins USING (id)
"""


def _pooled(days: list[int], avg: str, ratio: str) -> str:
    parts = []
    for d in days:
        parts.append(f"""p{d} AS (
  SELECT a.account_id, avg(b.transaction_amount) AS m
  FROM c a JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - {d * 86400} AND a.t
  GROUP BY a.account_id)""")
    cols = []
    joins = []
    for d in days:
        cols.append(f"p{d}.m AS {avg.format(d=d)}, "
                    f"coalesce(CASE WHEN p{d}.m <> 0 THEN c.transaction_amount / p{d}.m END, 1) AS {ratio.format(d=d)}")
        joins.append(f"LEFT JOIN p{d} ON c.account_id = p{d}.account_id")
    return (f"WITH {_C},\n" + ",\n".join(parts) + "\nSELECT c.id, " + ", ".join(cols)
            + "\nFROM c " + " ".join(joins))


TRANSFER_AMOUNT_RATIO_SQL = _pooled([30, 90], "avgamt{d}d", "amtratio{d}d")
TRANSFER_AMOUNT_RATIO_60D_SQL = _pooled([60], "avgamt{d}d", "amtratio{d}d")

TRAILING_MEAN_AMOUNT_RATIO_SQL = f"""
WITH {_C},
m AS (
  SELECT a.id,
    avg(b.transaction_amount) FILTER (WHERE b.t >= a.t - 30 * 86400) AS mean30d,
    avg(b.transaction_amount) AS mean90d
  FROM c a LEFT JOIN c b ON a.account_id = b.account_id AND b.t BETWEEN a.t - 90 * 86400 AND a.t
  GROUP BY a.id)
SELECT c.id, m.mean30d,
  coalesce(CASE WHEN m.mean30d <> 0 THEN c.transaction_amount / m.mean30d END, 1) AS ratio30d,
  m.mean90d,
  coalesce(CASE WHEN m.mean90d <> 0 THEN c.transaction_amount / m.mean90d END, 1) AS ratio90d
FROM c JOIN m USING (id)
"""

FAN_OUT_SQL = f"""
WITH {_C}
SELECT id, dense_rank() OVER (PARTITION BY account_id, CAST(transaction_date AS DATE)
                              ORDER BY dest_account_id ASC NULLS FIRST) AS dest_acc
FROM c
"""

FAN_IN_SQL = f"""
WITH {_C}
SELECT id, dense_rank() OVER (PARTITION BY dest_account_id, CAST(transaction_date AS DATE)
                              ORDER BY account_id ASC NULLS FIRST) AS acc
FROM c
"""


def _cond_rank(name: str, key: str, cond: str, period: str = "CAST(transaction_date AS DATE)") -> str:
    return f"""
WITH {_C},
q AS (SELECT *, coalesce({cond}, false) AS qual FROM c)
SELECT id, CASE WHEN qual THEN rank() OVER (PARTITION BY {key}, {period}, qual ORDER BY transaction_date)
                ELSE 0 END AS {name}
FROM q
"""


INTERBANK_OUT_SQL = _cond_rank(
    "ibft_out", "account_id", "account_bank = 'KARSA' AND dest_bank IS NOT NULL AND dest_bank <> 'KARSA'")
INTERBANK_IN_SQL = _cond_rank(
    "ibft_in", "dest_account_id", "account_bank IS NOT NULL AND account_bank <> 'KARSA' AND dest_bank = 'KARSA'")
FOREIGN_RANK_SQL = _cond_rank(
    "trx_country", "account_id", "account_country IS NOT NULL AND account_country <> 'ID'")
SEASONAL_DECEMBER_SQL = _cond_rank(
    "trx_dec", "account_id", "month(transaction_date) = 12", period="month(transaction_date)")

SMALL_AMOUNTS_SQL = f"""
WITH {_C},
q AS (SELECT *, coalesce(transaction_amount <= 5000, false) AS q5,
             coalesce(transaction_amount <= 10000, false) AS q10 FROM c)
SELECT id,
  CASE WHEN q5 THEN rank() OVER (PARTITION BY account_id, CAST(transaction_date AS DATE), q5
                                 ORDER BY transaction_date) ELSE 0 END AS trx_5k,
  CASE WHEN q10 THEN rank() OVER (PARTITION BY account_id, CAST(transaction_date AS DATE), q10
                                  ORDER BY transaction_date) ELSE 0 END AS trx_10k
FROM q
"""


def _hour_bands(key: str, prefix: str, table_cte: str) -> str:
    return f"""
WITH {table_cte},
q AS (SELECT *, coalesce(hour(transaction_date) BETWEEN 0 AND 4, false) AS b05,
             coalesce(hour(transaction_date) BETWEEN 0 AND 2, false) AS b03,
             coalesce(hour(transaction_date) BETWEEN 21 AND 23, false) AS b21 FROM c)
SELECT id,
  CASE WHEN b05 THEN rank() OVER (PARTITION BY {key}, CAST(transaction_date AS DATE), b05
                                  ORDER BY transaction_date) ELSE 0 END AS {prefix}_0_5,
  CASE WHEN b03 THEN rank() OVER (PARTITION BY {key}, CAST(transaction_date AS DATE), b03
                                  ORDER BY transaction_date) ELSE 0 END AS {prefix}_0_3,
  CASE WHEN b21 THEN rank() OVER (PARTITION BY {key}, CAST(transaction_date AS DATE), b21
                                  ORDER BY transaction_date) ELSE 0 END AS {prefix}_21_0
FROM q
"""


TRANSFER_HOURS_SQL = _hour_bands("account_id", "time", _C)


def travel_sql(cte: str, key: str, lat: str, lon: str, time_col: str, select: str) -> str:
    """Previous event per key by (time, id), NULL times first, then distance and hours."""
    return f"""
WITH {cte},
o AS (
  SELECT id, {key} AS k, {lat} AS lat, {lon} AS lon, {time_col} AS ts,
    CASE WHEN {key} IS NOT NULL THEN lag({lat}) OVER w END AS plat,
    CASE WHEN {key} IS NOT NULL THEN lag({lon}) OVER w END AS plon,
    CASE WHEN {key} IS NOT NULL THEN lag({time_col}) OVER w END AS pts
  FROM c
  WINDOW w AS (PARTITION BY {key} ORDER BY {time_col} ASC NULLS FIRST, id)),
d AS (
  SELECT id,
    CASE WHEN plat IS NULL OR plon IS NULL OR lat IS NULL OR lon IS NULL THEN NULL
         WHEN plat = lat AND plon = lon THEN 0.0
         ELSE round(6371.0 * acos(greatest(-1.0, least(1.0,
              sin(radians(plat)) * sin(radians(lat))
              + cos(radians(plat)) * cos(radians(lat)) * cos(radians(lon) - radians(plon))))), 4) END AS distance,
    date_diff('second', pts, ts) / 3600.0 AS hours
  FROM o)
SELECT id, {select} FROM d
"""


_SPEED = "CASE WHEN distance IS NULL OR hours IS NULL THEN 0.0 WHEN hours = 0 THEN 10000.0 ELSE distance / hours END"

TRANSFER_TRAVEL_SQL = travel_sql(_C, "account_id", "account_lat", "account_lon", "transaction_date",
                                 "distance, hours")
TRANSFER_SPEED_SQL = travel_sql(_C, "account_id", "account_lat", "account_lon", "transaction_date",
                                f"{_SPEED} AS velocity")


def _feature_join(parts: list[tuple[str, list[str]]], event_cols: str) -> str:
    sel = [f"c.{c}" for c in event_cols.split(", ")]
    joins = []
    for i, (sql, cols) in enumerate(parts):
        sel += [f"f{i}.{c}" for c in cols]
        joins.append(f"JOIN ({sql}) f{i} USING (id)")
    return f"WITH {_C}\nSELECT {', '.join(sel)}\nFROM c " + "\n".join(joins)


_EVENT_COLS = ("id, account_id, account_bank, account_type, account_status, account_balance, account_country, "
               "account_lat, account_lon, transaction_id, transaction_amount, transaction_date, transaction_type, "
               "transaction_type_name, transaction_category, transaction_channel, transaction_limit, terminal_id, "
               "terminal_network, dest_account_id, dest_bank, dest_account_type, dest_account_status, "
               "dest_account_balance, dest_account_country, ip, country, transaction_status")

BUILD_TRANSFER_FEATURES_SQL = _feature_join([
    (FAN_OUT_SQL, ["dest_acc"]), (FAN_IN_SQL, ["acc"]), (INTERBANK_OUT_SQL, ["ibft_out"]),
    (INTERBANK_IN_SQL, ["ibft_in"]),
    (TRANSFER_FLOW_SQL, ["amtout5m", "amtin5m", "inout5m", "amtout30m", "amtin30m", "inout30m",
                         "amtout1h", "amtin1h", "inout1h"]),
    (SEASONAL_DECEMBER_SQL, ["trx_dec"]), (SMALL_AMOUNTS_SQL, ["trx_5k", "trx_10k"]),
    (TRANSFER_HOURS_SQL, ["time_0_5", "time_0_3", "time_21_0"]),
    (TRANSFER_COUNTS_SQL, ["trx30s", "trx1m"]), (TRANSFER_DESTINATIONS_SQL, ["dest1m"]),
    (TRANSFER_COUNTS_SQL, ["trx30m"]), (TRANSFER_DESTINATIONS_SQL, ["dest30m"]),
    (TRANSFER_COUNTS_SQL, ["trx1h"]), (TRANSFER_SPEED_SQL, ["velocity"]),
    (TRANSFER_AMOUNT_RATIO_SQL, ["amtratio30d", "amtratio90d"]),
], _EVENT_COLS)
