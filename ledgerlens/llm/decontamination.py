"""Finding benchmark items in documents: rare word pairs seed the search, local alignment scores it.

A copy that scores well enough keeps a known number of its item's word pairs,
however its edits are spread.  So all but one less than that number of an
item's pairs, the rarest ones, lead to every such copy, in however many
documents they are.  There the item is aligned with the document word by word
(Smith-Waterman), so copies with replaced, added or missing words are found
too.  The benchmark is read in blocks of a fixed number of items, each small
enough to go to every task, and each is matched against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.words import Words, hash_words, inside, ngram_hashes, text_slices
from ledgerlens.session import ship_package

MIN_WORDS = 4
BLOCK_ITEMS = 20_000
MATCH, MISMATCH, GAP = 2, -1, -1
# Pairs aligned at once.
_PAIRS = 512


class Seeds(NamedTuple):
    keys: np.ndarray    # sorted n-gram hashes
    item: np.ndarray    # the item of each
    offset: np.ndarray  # its place in the item


def needed_score(size: np.ndarray, min_score: float) -> np.ndarray:
    """The least alignment score at which an item of ``size`` words counts as found."""
    return np.maximum(np.ceil(min_score * MATCH * size - 1e-6), 1).astype(np.int64)


def kept_ngrams(size: np.ndarray, need: np.ndarray, width: int) -> np.ndarray:
    """How many of an item's words (``width`` 1) or word pairs (2) every copy that scores ``need`` keeps.

    With m words matched, 2 m - need is left to pay for what comes between
    them, at 1 or more each, and each such break parts one pair.
    """
    return need - size - 1 if width == 2 else -(-need // MATCH)


def item_seeds(items: Words, width: int) -> Seeds:
    owners = items.owners()
    at = inside(items.starts, owners, width)
    keys, item, offset = ngram_hashes(items.hashes, width)[at], owners[at], at - items.starts[owners[at]]
    order = np.argsort(keys, kind="stable")
    return Seeds(keys[order], item[order], offset[order])


def rarest_seeds(seeds: Seeds, spread: np.ndarray, kept: np.ndarray) -> Seeds:
    """Of each item the rarest seeds, so many that a copy that has any ``kept`` of all its seeds has one of them."""
    order = np.lexsort([spread, seeds.item])
    count = np.bincount(seeds.item, minlength=len(kept))
    rank = np.arange(len(order)) - np.repeat(np.cumsum(count) - count, count)
    chosen = np.sort(order[rank <= (count - kept)[seeds.item[order]]])
    return Seeds(*(c[chosen] for c in seeds))


def find_keys(words: Words, keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents with one of the sorted ``keys``, and the first position of that key."""
    at = inside(words.starts, words.owners(), width)
    if not len(at) or not len(keys):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    own = ngram_hashes(words.hashes, width)[at]
    first = np.searchsorted(keys, own)
    hit = np.flatnonzero(keys[np.minimum(first, len(keys) - 1)] == own)
    return at[hit], first[hit]


def seed_hits(words: Words, seeds: Seeds, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places in the documents with a seed, and the seed's number; one row for each of the items that share it."""
    at, first = find_keys(words, seeds.keys, width)
    count = np.searchsorted(seeds.keys, seeds.keys[first], "right") - first
    each = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(at, count), np.repeat(first, count) + each


def align(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of rows of word hashes; 0 pads an item, 1 pads a text."""
    column = np.arange(texts.shape[1] + 1) * -GAP
    above = np.zeros((len(texts), texts.shape[1] + 1), np.int64)
    best = np.zeros(len(texts), np.int64)
    for word in items.T:
        score = np.where(texts == word[:, None], MATCH, MISMATCH)
        here = np.zeros_like(above)
        here[:, 1:] = np.maximum(np.maximum(above[:, :-1] + score, above[:, 1:] + GAP), 0)
        # A gap along the text costs the same per word from wherever it starts.
        above = np.maximum.accumulate(here + column, axis=1) - column
        best = np.maximum(best, above.max(axis=1))
    return best


def _windows(words: Words, starts: np.ndarray, begin: np.ndarray, width: np.ndarray, pad: int) -> np.ndarray:
    """Word hashes from ``begin`` on, cut to the document that ``starts`` gives and padded to one width."""
    place = begin[:, None] + np.arange(int(width.max()))
    held = (place >= starts[:, :1]) & (place < starts[:, 1:]) & (np.arange(place.shape[1]) < width[:, None])
    return np.where(held, words.hashes[np.clip(place, 0, len(words.hashes) - 1)], np.uint64(pad))


def shared_words(items: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """How many words of each item its text has, in any order."""
    count = np.zeros(len(texts), np.int64)
    for word in items.T:
        count += (texts == word[:, None]).any(axis=1)
    return count


def match_items(words: Words, items: Words, seeds: Seeds, width: int,
                min_score: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, item and score (1: the whole item, unchanged) wherever a seed leads to a copy."""
    at, seed = seed_hits(words, seeds, width)
    doc, item = words.owners()[at], seeds.item[seed]
    sizes = np.diff(items.starts)
    # One alignment for the seeds that place the item at about the same spot.
    step = np.maximum(sizes // 4, 1)
    spot = (at - seeds.offset[seed]) // step[item]
    low, span = spot.min(initial=0), np.ptp(spot) + 1 if len(spot) else 1
    first = np.unique((item * len(words.starts) + doc) * span + spot - low, return_index=True)[1]
    first = first[np.argsort(sizes[item[first]], kind="stable")]
    doc, item, begin = doc[first], item[first], (spot * step[item])[first]
    need = needed_score(sizes, min_score)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for a in range(0, len(doc), _PAIRS):
        d, i, b = (x[a:a + _PAIRS] for x in (doc, item, begin))
        # A copy can have so many added words before or after the seed.
        slack = np.maximum(MATCH * sizes[i] - need[i], 0)
        own = np.column_stack([items.starts[i], items.starts[i + 1]])
        text = np.column_stack([words.starts[d], words.starts[d + 1]])
        own = _windows(items, own, items.starts[i], sizes[i], 0)
        text = _windows(words, text, b - slack, sizes[i] + step[i] + 2 * slack, 1)
        likely = np.flatnonzero(MATCH * shared_words(own, text) >= need[i])
        best = align(own[likely], text[likely])
        good = best >= need[i[likely]]
        likely = likely[good]
        found.append((d[likely], i[likely], best[good] / (MATCH * sizes[i[likely]])))
    return tuple(np.concatenate(c) for c in zip(*found))


def _match_block(docs: DataFrame, texts: pa.Array, ids: pa.Array, min_score: float) -> DataFrame:
    spark = docs.sparkSession
    items = hash_words(texts, lower=True)
    sizes = np.diff(items.starts)
    need = needed_score(sizes, min_score)
    # Pairs are rarer than words, but at a low score a copy may keep none.
    width = 2 if (kept_ngrams(sizes, need, 2) > 0).all() else 1
    seeds = item_seeds(items, width)
    keys = spark.sparkContext.broadcast(np.unique(seeds.keys))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys.value), np.int64)
        for part in text_slices(batches):
            found = find_keys(hash_words(part.column("text"), lower=True), keys.value, width)[1]
            total += np.bincount(found, minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["key", "n"])

    found = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).toArrow()
    spread = np.zeros(len(keys.value), np.int64)
    spread[found["key"].to_numpy()] = found["n"].to_numpy()
    rarest = rarest_seeds(seeds, spread[np.searchsorted(keys.value, seeds.keys)], kept_ngrams(sizes, need, width))
    chosen = spark.sparkContext.broadcast((tuple(items[:2]), tuple(rarest), ids))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, own, ids = chosen.value
        items, seeds = Words(*held, None), Seeds(*own)
        for part in text_slices(batches):
            doc, item, score = match_items(hash_words(part.column("text"), lower=True), items, seeds, width, min_score)
            yield pa.record_batch([part.column("doc_id").take(pa.array(doc)), ids.take(pa.array(item)),
                                   pa.array(score)], ["doc_id", "item_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(search, f"doc_id {id_type}, item_id long, score double")


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_score: float = 0.7) -> DataFrame:
    """Pairs of ``doc_id`` and ``item_id`` where a benchmark item occurs in a document, with the best ``score``.

    A score of 1 is the whole item, word for word (A-Z folded).  A replaced
    word costs one and a half words' worth, an added one half, so the default
    accepts an item of which four words in five are unchanged.  NULL and empty
    texts on either side match nothing, and so do items of fewer than four
    words.  Repeated rows give one result.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(words >= MIN_WORDS).distinct()
    blocks = -(-items.count() // BLOCK_ITEMS)
    none = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("score")).limit(0)
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        if part.num_rows:
            found.append(_match_block(docs, part["text"].combine_chunks(), part["item_id"].combine_chunks(), min_score))
    return reduce(DataFrame.unionByName, found, none).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
