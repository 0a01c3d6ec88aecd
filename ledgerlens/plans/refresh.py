"""Incremental maintenance of the transfer feature table.

When new transfers arrive, only rows whose features can change are
recomputed:

* windows, money flows, daily ranks and fan-out of every (account, day) that
  sent or received a new transfer, and of the next day where a window of the
  last hour reaches into it; their context is the day before;
* pooled averages, December order and travel of every account that sent a new
  transfer; their context is all rows of those accounts;
* receiver ranks (fan-in, inbound interbank order) of every (destination,
  day) that received a new transfer.

Other rows keep their stored values.  NULL keys form groups of their own, so
a new row without a sender (or destination) refreshes the rows without one.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.domains import TRANSFER
from ledgerlens.functions.time import day_number
from ledgerlens.operators import drop_axes
from ledgerlens.operators.axes import DAYCOL, SEC
from ledgerlens.plans import transfer as tp
from ledgerlens.session import output_path
from ledgerlens.sources.raw import table_path
from ledgerlens.streaming.store import VersionedTable

POSTING_FORMAT = "M/d/yyyy H:mm"
DEFAULT_CUTOFF = "2024-07-01"


def _touched_days(fresh: DataFrame) -> DataFrame:
    """(``_a``, ``_d``, ``_changed``): the days of accounts on which new transfers change features, and the days before
    those, which are only context."""
    reach = F.col(SEC) + tp.LONGEST_WINDOW
    days = F.array_distinct(F.array(F.col(DAYCOL), F.coalesce(day_number(reach), F.col(DAYCOL))))
    received = fresh.where(F.col("dest_account_id").isNotNull())
    changed = (fresh.select(F.col("account_id").alias("_a"), F.explode(days).alias("_d"))
                    .unionByName(received.select(F.col("dest_account_id").alias("_a"), F.explode(days).alias("_d"))))
    both = F.explode(F.array(F.struct(F.col("_d"), F.lit(True).alias("_changed")),
                             F.struct((F.col("_d") - 1).alias("_d"), F.lit(False).alias("_changed"))))
    return (changed.distinct().select("_a", both.alias("_x")).select("_a", "_x.*")
                   .groupBy("_a", "_d").agg(F.max("_changed").alias("_changed")))


def refresh_features(all_rows: DataFrame, new_rows: DataFrame, old: DataFrame | None) -> DataFrame:
    """The feature table over ``all_rows`` (conformed, ``new_rows`` included), reusing ``old``."""
    if old is None:
        return tp.transfer_features(all_rows)
    every = tp.prepare(all_rows)
    narrow = tp.narrow_base(every)
    fresh = tp.narrow_base(tp.prepare(new_rows))

    days = _touched_days(fresh).checkpoint(eager=True)
    near = narrow.join(days, narrow["account_id"].eqNullSafe(days["_a"]) & (narrow[DAYCOL] == days["_d"])).drop("_a", "_d")
    inflows = narrow.join(days, (narrow["dest_account_id"] == days["_a"]) & (narrow[DAYCOL] == days["_d"]), "left_semi")
    daily = (tp.with_daily_features(near, inflows).where("_changed")
               .select("id", *tp.DAILY_FEATURES, F.lit(True).alias("_daily")))

    senders = fresh.select(F.col("account_id").alias("_a")).distinct()
    known = narrow.join(senders, narrow["account_id"].eqNullSafe(senders["_a"]), "left_semi").checkpoint(eager=True)
    history = tp.history_features(known).withColumn("_history", F.lit(True))

    pairs = fresh.select(F.col("dest_account_id").alias("_a"), F.col(DAYCOL).alias("_d")).distinct()
    receivers = narrow.join(pairs, narrow["dest_account_id"].eqNullSafe(pairs["_a"]) & (narrow[DAYCOL] == pairs["_d"]),
                            "left_semi")
    received = tp.receiver_features(receivers).withColumn("_received", F.lit(True))

    kept = old.select("id", *[F.col(c).alias(f"_old_{c}") for c in tp.FEATURE_COLUMNS])
    joined = (drop_axes(every).join(daily, "id", "left").join(history, "id", "left").join(received, "id", "left")
                             .join(kept, "id", "left"))
    source = ({c: "_daily" for c in tp.DAILY_FEATURES} | {c: "_history" for c in tp.HISTORY_FEATURES}
              | {c: "_received" for c in tp.RECEIVER_FEATURES})
    return joined.select(*TRANSFER.columns, *[
        F.when(F.col(source[c]).isNotNull(), F.col(c)).otherwise(F.col(f"_old_{c}")).alias(c) for c in tp.FEATURE_COLUMNS])


def conformed_with_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conformed transfers with their posting day (NULL when the posting time is unusable)."""
    from ledgerlens.sources.raw import conform
    from pyspark.sql import types as T
    schema = T.StructType(list(TRANSFER.raw_schema.fields) + [T.StructField("ppn_dttm", T.StringType())])
    raw = spark.read.schema(schema).parquet(table_path(data_dir, TRANSFER.name))
    posted = raw.select("id", F.to_date(F.try_to_timestamp(F.col("ppn_dttm"), F.lit(POSTING_FORMAT))).alias("posted"))
    return conform(raw, TRANSFER).join(posted.dropDuplicates(["id"]), "id")


def refresh_transfer_features(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF,
                              run_days: int = 31) -> DataFrame:
    """Build the feature table from transfers posted before ``cutoff``, then merge later
    postings in runs of ``run_days`` posting days, ending equal to a full rebuild."""
    # Each run reads a few columns of all rows several times, so they are stored by column.
    path = output_path(spark, f"posted-transfers/{uuid.uuid4().hex}")
    conformed_with_posting(spark, data_dir).write.parquet(path)
    rows = spark.read.parquet(path)
    start = dt.date.fromisoformat(cutoff)
    table = VersionedTable(spark, output_path(spark, "transfer_features_refreshed"))
    initial = rows.where(F.col("posted").isNull() | (F.col("posted") < F.lit(start)))
    current = table.commit(tp.transfer_features(initial.drop("posted")), 0)
    last = rows.agg(F.max("posted")).first()[0]
    version, lo = 0, start
    while last is not None and lo <= last:
        hi = lo + dt.timedelta(days=run_days)
        new = rows.where((F.col("posted") >= F.lit(lo)) & (F.col("posted") < F.lit(hi)))
        if not new.isEmpty():
            upto = rows.where(F.col("posted").isNull() | (F.col("posted") < F.lit(hi)))
            version += 1
            current = table.commit(refresh_features(upto.drop("posted"), new.drop("posted"), current), version)
        lo = hi
    return current



