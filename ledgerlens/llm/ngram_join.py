"""Exact self-join of documents on the Jaccard similarity of their word n-gram sets.

Two sets can only be similar enough if their least common n-grams, a short
prefix of each set in one shared order, have an n-gram in common.  An index
of these prefixes holds the candidates.  Pairs are not listed from it at once:

- Equal sets are one set, and an index list that holds one set is dropped.
- Large sets are indexed by a share of all n-grams, chosen by hash, which is
  enough to find their partners; small sets by all of theirs.  The order is the
  number of sets with an n-gram, so a set with more n-grams of its own than a
  similar set may lack leaves the index, and passages that many documents
  share are hardly ever in a prefix.
- Links by answer: every set is compared with a leader, the smallest set that
  it shares an index list with.  Sets linked to one leader are in one group,
  so nothing within it needs comparing, and lists inside one group are dropped.
  This is repeated with new leaders.
- What is left lies between groups.  Lists are read in blocks by set size, and
  an entry is skipped where its position in the prefixes shows that too few
  n-grams can follow.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.components import connected_components
from ledgerlens.llm.store import broadcast_if_small, stored, stored_for
from ledgerlens.llm.words import Words, hash_words, ngram_hashes, text_slices
from ledgerlens.session import ship_package

MAX_BROADCAST_SETS = 1 << 21
LEADER_ROUNDS = 3
# Sets with fewer n-grams are indexed by all of them.
SMALL_SET = 64
# The share of n-grams that index larger sets, as a multiple of those that a similar set may lack.
INDEXED_SHARE = 5 / 3


def ngram_sets(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of each document, sorted, and where each document's begin.

    A document with fewer than ``n`` words has its whole sequence as one.
    """
    size = np.diff(words.starts)
    count = np.where(size >= n, size - n + 1, (size > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(size)), count)
    begin = np.repeat(words.starts[:-1], count) + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    grams = np.empty(len(owner), np.uint64)
    long = np.repeat(size >= n, count)
    every = ngram_hashes(words.hashes, n)
    grams[long] = every[begin[long]] if len(every) else 0
    for length in range(1, n):
        own = np.repeat(size == length, count)
        if own.any():
            grams[own] = ngram_hashes(words.hashes, length)[begin[own]] + np.uint64(length)
    order = np.lexsort((grams, owner))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    starts = np.concatenate([[0], np.cumsum(np.bincount(owner[new], minlength=len(size)))])
    return grams[new], starts


def set_keys(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole set."""
    with np.errstate(over="ignore"):
        mixed = (grams ^ (grams >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed ^ (mixed >> np.uint64(31)), dtype=np.uint64)])
        key = (total[starts[1:]] - total[starts[:-1]]) * np.uint64(0x9E3779B97F4A7C15)
        return (key ^ (key >> np.uint64(32))) + np.diff(starts).astype(np.uint64)


def index_entries(grams: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What may index each set: positions of n-grams, whether each stands for the small sets' index, and how many the
    set has in that index.

    Of two similar sets, either both are small or just above, and have all
    their n-grams in the small sets' index; or both are large and in the other
    index, by a share of their n-grams.  A large set that has no more n-grams
    in that share than a similar set may lack is in both.
    """
    size = np.diff(starts)
    owner = np.repeat(np.arange(len(size)), size)
    chosen = grams < np.uint64(min(INDEXED_SHARE * (100 - percent) / 100, 0.99) * 2.0 ** 64)
    held = np.bincount(owner[chosen], minlength=len(size))
    small = (size * percent < SMALL_SET * 100) | (held <= size - -(-percent * size // 100))
    every, share = np.flatnonzero(small[owner]), np.flatnonzero(chosen & (size >= SMALL_SET)[owner])
    return (np.concatenate([every, share]), np.repeat([True, False], [len(every), len(share)]),
            np.concatenate([size[owner[every]], held[owner[share]]]))


def _longs(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


def _count_shared(pairs: DataFrame, sets: DataFrame, grams: Callable[[str], Column]) -> DataFrame:
    """Pairs (``a``, ``b``: stored) with the number of n-grams their sets share, and both sizes.

    ``grams`` gives the n-grams of side a or b.
    """
    sets = sets.select("set", "high", "low", F.size("high").cast("long").alias("size"))
    left, right = (sets.select(*(F.col(c).alias(f"{c}_{s}") for c in sets.columns)) for s in ("a", "b"))
    # Only sets that a pair names have to move.
    named = broadcast_if_small(stored(pairs.select("b").distinct(), "named"), MAX_BROADCAST_SETS)
    right = right.join(named, right["set_b"] == named["b"], "left_semi")
    both = (left.join(broadcast_if_small(pairs, MAX_BROADCAST_SETS), F.col("set_a") == F.col("a"))
                .join(right, F.col("b") == F.col("set_b")))
    return both.select("a", "b", F.size(F.array_intersect(grams("a"), grams("b"))).cast("long").alias("shared"),
                       "size_a", "size_b")


def compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs with ``shared``, counted on half of each hash, and the ``doubt``: how far off that count can be.

    Half hashes of different n-grams meet about size_a * size_b / 2^32 times.
    Sixteen times that and four more is passed about as rarely as two whole
    hashes meet.
    """
    doubt = 4 + F.floor(F.col("size_a").cast("double") * F.col("size_b") / 2.0 ** 28).cast("long")
    return _count_shared(stored(pairs, "pairs"), sets, lambda side: F.col(f"high_{side}")).withColumn("doubt", doubt)


def similar(percent: int, shared: Column | None = None) -> Column:
    shared = F.col("shared") if shared is None else shared
    return shared * 100 >= (F.col("size_a") + F.col("size_b") - shared) * percent


def _most_shared() -> Column:
    """How many n-grams two sets can share if the first one they share has these places in their prefixes."""
    return F.least(F.col("size_a") - F.col("place_a"), F.col("size_b") - F.col("place_b"))


def settle(compared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Count again on whole hashes where the doubt decides whether a stored pair is similar."""
    low, high = F.col("shared") - F.col("doubt"), F.col("shared") + F.col("doubt")
    unsure = similar(percent, high) & ~similar(percent, low)

    def whole(side: str) -> Column:
        return F.zip_with(f"high_{side}", f"low_{side}", lambda high, low: F.shiftleft(high.cast("long"), 32).bitwiseOR(
            low.cast("long").bitwiseAND(F.lit((1 << 32) - 1))))

    exact = _count_shared(stored(compared.where(unsure).select("a", "b"), "unsure"), sets, whole)
    return compared.where(~unsure).unionByName(exact.withColumn("doubt", F.lit(0).cast("long")))


def _relabel(index: DataFrame, links: DataFrame | None) -> DataFrame:
    """Index rows with their set's group, without the lists that hold a single group."""
    if links is None:
        index = index.withColumn("unit", F.col("set"))
    else:
        groups = connected_components(links)
        index = (index.drop("unit").join(groups, index["set"] == groups["node"], "left")
                      .withColumn("unit", F.coalesce("label", "set")).drop("node", "label"))
    open_lists = index.groupBy("gram").agg(F.min("unit").alias("x"), F.max("unit").alias("y")).where("x <> y")
    return stored(index.join(open_lists.select("gram"), "gram"), "open-lists")


def link_sets(index: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that join all sets which chains of similar pairs connect."""
    tried, links, open_index = None, None, index
    for _ in range(LEADER_ROUNDS):
        # Each set's next leader: the smallest untried set outside its group that leads one of its lists and can match.
        first = F.struct("unit", "set")
        lead = F.struct(F.col("set").alias("b"), F.col("size").alias("size_b"), F.col("place").alias("place_b"))
        lowest = open_index.groupBy("gram").agg(F.min_by(lead, first).alias("lead"), F.min("unit").alias("lead_unit"))
        pairs = (open_index.withColumnsRenamed({"set": "a", "size": "size_a", "place": "place_a"})
                           .join(lowest.select("gram", "lead.*", "lead_unit"), "gram")
                           .where((F.col("unit") != F.col("lead_unit")) & similar(percent, _most_shared())).select("a", "b"))
        if tried is not None:
            pairs = pairs.distinct().join(tried.select("a", "b"), ["a", "b"], "left_anti")
        pairs = pairs.groupBy("a").agg(F.min("b").alias("b"))
        compared = stored(settle(stored(compare(pairs, sets), "compared"), sets, percent), "leaders")
        tried = compared if tried is None else tried.unionByName(compared)
        new = compared.where(similar(percent)).select("a", "b")
        if new.isEmpty():
            break
        links = new if links is None else links.unionByName(new)
        open_index = _relabel(open_index, links)
    rest = _between_groups(open_index, tried.select("a", "b"), sets, percent)
    return rest if links is None else links.unionByName(rest)


def _between_groups(index: DataFrame, tried: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between sets of different groups that no leader has found."""
    # Sets at most 1 / percent apart in size are in the same or in neighbouring blocks.
    block = F.floor(F.log("size") / -math.log(percent / 100.0)).cast("int")
    x, y = (index.select("gram", blocks.alias("block"),
                         *(F.col(c).alias(f"{c}_{s}") for c in ("set", "unit", "size", "place")))
            for s, blocks in (("a", block), ("b", F.explode(F.array(block, block + 1)))))
    pairs = (x.join(y, ["gram", "block"]).where((F.col("unit_a") != F.col("unit_b")) & similar(percent, _most_shared()))
              .select(F.greatest("set_a", "set_b").alias("a"), F.least("set_a", "set_b").alias("b")).distinct())
    tried = tried.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs = pairs.join(tried, ["a", "b"], "left_anti")
    return settle(stored(compare(pairs, sets), "compared"), sets, percent).where(similar(percent)).select("a", "b")


def join_similar(docs: DataFrame, n: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles`` and ``component_id``.

    A document's set holds its distinct ``n``-word shingles, or its whole
    sequence if it has fewer words.  Documents link when their sets share at
    least ``percent`` of their union; ``component_id`` is the smallest doc_id
    that links lead to, the document's own included.  NULL, empty and blank
    texts have no shingles and link with nothing.  Rows that repeat a doc_id
    give repeated results.  ``lower`` folds A-Z first.  Other columns are
    ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, starts = ngram_sets(hash_words(part.column("text"), lower), n)
            yield pa.record_batch([part.column("doc_id"), _longs(set_keys(grams, starts)), pa.array(np.diff(starts))],
                                  ["doc_id", "set", "n_shingles"])

    signed = stored(docs.mapInArrow(sign, "doc_id long, set long, n_shingles long"), "set-keys")

    def index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, starts = ngram_sets(hash_words(part.column("text"), lower), n)
            keys = set_keys(grams, starts)
            at, small, held = index_entries(grams, starts, percent)
            owner = np.searchsorted(starts, at, "right") - 1
            once = np.zeros(len(keys), bool)
            once[np.unique(keys, return_index=True)[1]] = True
            kept = once[owner]  # copies near each other are indexed once
            at, owner, small = at[kept], owner[kept], small[kept]
            # The two indexes share no list: one has its n-grams hashed again.
            gram = np.where(small, (grams[at] ^ (grams[at] >> np.uint64(31))) * np.uint64(0xD6E8FEB86659FD93), grams[at])
            yield pa.record_batch([_longs(gram), _longs(keys[owner]), pa.array(np.diff(starts)[owner].astype(np.int32)),
                                   pa.array(held[kept].astype(np.int32)), pa.array(small)],
                                  ["gram", "set", "size", "held", "small"])

    found = docs.mapInArrow(index_rows, "gram long, set long, size int, held int, small boolean")
    with stored_for(found, "entries") as entries:
        lists = (entries.groupBy("gram").agg(F.min("set").alias("x"), F.max("set").alias("y"), F.count("*").alias("n"))
                        .where("x <> y").select("gram", "n"))
        own = Window.partitionBy("set", "small")
        # A set's n-grams that no other set has come first in its prefix.
        place = F.col("held") - F.count("*").over(own) + F.row_number().over(own.orderBy("n", "gram")) - 1
        size = F.col("size").cast("long")
        index = (entries.join(lists, "gram").distinct().select("gram", "set", size.alias("size"), place.alias("place"))
                        .where(F.col("place") <= F.col("size") - F.ceil(F.col("size") * percent / 100)))
        index = stored(index, "index")
    index = _relabel(index, None)

    owners = signed.groupBy("set").agg(F.min("doc_id").alias("doc_id"))
    asked = stored(owners.join(index.select("set").distinct(), "set").select("doc_id"), "indexed-documents")

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            grams, starts = ngram_sets(hash_words(part.column("text"), lower), n)
            starts_at, signed_grams = pa.array(starts.astype(np.int32)), grams.view(np.int64)
            high = pa.ListArray.from_arrays(starts_at, pa.array((signed_grams >> 32).astype(np.int32)))
            low = pa.ListArray.from_arrays(starts_at, pa.array(signed_grams.astype(np.int32)))
            yield pa.record_batch([_longs(set_keys(grams, starts)), high, low], ["set", "high", "low"])

    asked = broadcast_if_small(asked.withColumnRenamed("doc_id", "asked"), MAX_BROADCAST_SETS)
    chosen = docs.join(asked, docs["doc_id"].eqNullSafe(asked["asked"]), "left_semi")
    with stored_for(chosen.mapInArrow(hold, "set long, high array<int>, low array<int>"), "sets") as held:
        # Only repeated rows hold a set twice, so only theirs have to meet.
        twice = stored(held.groupBy("set").count().where("count > 1").select("set"), "repeated-sets")
        twice = broadcast_if_small(twice, MAX_BROADCAST_SETS)
        sets = held.join(twice, "set", "left_anti").unionByName(
            held.join(twice, "set", "left_semi").dropDuplicates(["set"]))
        links = stored(link_sets(index, sets, percent), "links")
    groups = connected_components(links)

    keyed = signed.join(groups, signed["set"] == groups["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "set").alias("unit"))
    heads = keyed.where("n_shingles > 0").groupBy("unit").agg(F.min("doc_id").alias("head"))
    return keyed.join(heads, "unit", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("head")).otherwise(F.col("doc_id")).alias("component_id"))
