"""Mixing document sources to target weights by repeating and sampling whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.store import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
# Sources whose totals may be sent to every task; more are joined through a shuffle.
MAX_BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """Target size per source (``source``, ``source_size``).

    Sources in code-point order, NULL last, take the weights in turn and share
    ``share`` times the whole size.  A target ends at ``max_repeats`` times its
    source; what exceeds that goes to the other sources by weight, until no
    target is above its end.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (rank % len(weights) + 1).cast("int"))
    sizes = stored(sizes.withColumn("weight", weight), "sources")
    goal = share * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    end = F.col("source_size") * float(max_repeats)
    # Words per unit of weight.  It only rises, so a source at its end stays there.
    level, ended = 0.0, -1
    while True:
        full = end <= F.col("weight") * level
        n, fixed, open_weight = sizes.agg(F.count(F.when(full, 1)), F.sum(F.when(full, end)),
                                          F.sum(F.when(~full, F.col("weight")))).first()
        if n == ended or not open_weight:
            break
        ended, level = n, (goal - (fixed or 0.0)) / open_weight
    return sizes.select("source", "source_size", F.least(end, F.col("weight") * level).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                max_repeats: float = 2.0, seed: int = 17) -> DataFrame:
    """How often the mix takes each document: ``copies``, next to the sizes it follows from.

    A source's rate is its target over its size.  Each of its documents is
    taken floor(rate) times, and once more if a hash of the seed and its doc_id
    falls below the rate's fraction; repeated runs therefore agree.  Sizes are
    counted in words.  NULL texts have size 0, a NULL source is a source, and
    repeated rows are mixed as separate documents with the same draw.
    Columns of ``docs`` other than doc_id, text and source are ignored.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_repeats)
    rates = broadcast_if_small(targets.withColumnRenamed("source", "mixed"), MAX_BROADCAST_SOURCES)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)) / float(1 << 40)
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (sized.join(rates, F.col("source").eqNullSafe(F.col("mixed")))
                 .select("doc_id", "source", "size", "source_size", "target", copies.alias("copies")))
