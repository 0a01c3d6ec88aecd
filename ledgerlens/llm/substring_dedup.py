"""Removing long word sequences that repeat across documents, through a compacted de Bruijn graph.

Every window of ``window`` words contains a k-mer of the smallest hash, its
anchor.  Neighbouring windows mostly share their anchor, and the stretch of
text under all windows with one anchor is a path through the graph of word
k-mers.  A repeated text repeats these paths, so one row per path stands for
some twenty windows.

1. Each path is cut out by its anchor and the hash of all its words; the
   smallest doc_id that has it is found by aggregation.
2. An anchor with only one path does not branch: all windows of the path
   start in the documents that have the path, and in no others.
3. Where an anchor has several paths, texts part ways within the windows.  One
   copy of each such path is opened, and its windows are compared one by one.
4. The repeated windows, as places in their documents, give the words to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.words import Words, covered, hash_words, inside, ngram_hashes, text_slices
from ledgerlens.session import ship_package

ANCHOR_WORDS = 8


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, by doubling."""
    size, length, low = len(values) - width + 1, 1, values
    while 2 * length <= width:
        low = np.minimum(low[:-length], low[length:])
        length *= 2
    return np.minimum(low[:size], low[width - length:width - length + size])


def cut_paths(words: Words, window: int) -> tuple[np.ndarray, ...]:
    """Paths of all documents: document, first window, number of windows, anchor and hash of the path."""
    owners = words.owners()
    valid = inside(words.starts, owners, window)
    if not len(valid):
        none = np.empty(0, np.int64)
        return none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    anchors = window_minima(ngram_hashes(words.hashes, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)[valid]
    new = np.ones(len(valid), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owners[valid[1:]] != owners[valid[:-1]])
    # An anchor that keeps returning would make a path that its ends don't tell.
    place = np.arange(len(valid))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % window == 0
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(valid)))
    begin = valid[first]
    # A path is told by its windows: the first, the last and how many.
    windows = ngram_hashes(words.hashes, window)
    with np.errstate(over="ignore"):
        path = windows[begin] * np.uint64(0x9E3779B97F4A7C15)
        path = (path ^ (path >> np.uint64(31))) + windows[begin + count - 1]
        path = path * np.uint64(0xBF58476D1CE4E5B9) + count.astype(np.uint64)
    return owners[begin], begin - words.starts[owners[begin]], count, anchors[first], path


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def find_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Stretches of windows (doc_id, first, count) that also start in a document with a smaller doc_id."""

    def paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            doc, first, count, anchor, path = cut_paths(hash_words(part.column("text")), window)
            yield pa.record_batch([part.column("doc_id").take(pa.array(doc)), pa.array(first.astype(np.int32)),
                                   pa.array(count.astype(np.int32)), _as_long(anchor), _as_long(path)],
                                  ["doc_id", "first", "count", "anchor", "path"])

    found = docs.mapInArrow(paths, "doc_id long, first int, count int, anchor long, path long")
    # Only anchors found in two documents can tell of a repeat.
    spread = (found.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
                   .where("low < high").select("anchor"))
    shared = stored(found.join(spread, "anchor"), "shared-paths")
    owner = (shared.groupBy("anchor", "path").agg(F.min(F.struct("doc_id", "first", "count")).alias("own"))
                   .select("anchor", "path", "own.*"))
    owner = stored(owner, "path-owners")
    lead = owner.select("anchor", "path", F.col("doc_id").alias("low"))
    marked = shared.join(lead, ["anchor", "path"])
    whole = marked.where("doc_id > low").select("doc_id", "first", "count")

    branching = owner.groupBy("anchor").agg(F.count("*").alias("paths")).where("paths > 1").select("anchor")
    opened = owner.join(branching, "anchor")
    asked = opened.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count", "anchor", "path")).alias("paths"))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words = hash_words(part.column("text"))
            every = ngram_hashes(words.hashes, window)
            lists = part.column("paths")
            doc = pc.list_parent_indices(lists).to_numpy()
            rows = lists.flatten()
            first, count, anchor, path = (pc.struct_field(rows, [i]).to_numpy() for i in range(4))
            row = np.repeat(np.arange(len(doc)), count)
            offset = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            at = words.starts[doc[row]] + first[row] + offset
            yield pa.record_batch([part.column("doc_id").take(pa.array(doc[row])), pa.array(anchor[row]),
                                   pa.array(path[row]), pa.array(offset.astype(np.int32)), _as_long(every[at])],
                                  ["doc_id", "anchor", "path", "offset", "window"])

    each = stored(docs.join(asked, "doc_id").mapInArrow(
        windows, "doc_id long, anchor long, path long, offset int, window long"), "open-windows")
    lowest = each.groupBy("anchor", "window").agg(F.min("doc_id").alias("lowest"))
    # A window of a path's first document that starts in a smaller one; the
    # path's other documents are removed whole already.
    earlier = (each.join(lowest, ["anchor", "window"]).where("lowest < doc_id")
                   .select("doc_id", "anchor", "path", "offset").distinct())
    single = (shared.join(earlier, ["doc_id", "anchor", "path"])
                    .select("doc_id", (F.col("first") + F.col("offset")).alias("first"), F.lit(1).alias("count")))
    return whole.unionByName(single)


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Per doc_id: ``n_words``, ``n_removed`` and the ``text`` that is kept, its words joined by one space.

    A word is removed if it lies in a window of ``window`` consecutive words
    that also starts in a document with a smaller doc_id.  Windows are judged
    on the texts as they came.  NULL and empty texts, and texts shorter than a
    window, lose nothing; a NULL text has no words.  Rows with a NULL doc_id
    neither lose words nor cause others to.  Rows that repeat a doc_id
    are copies of one document and never repeat each other.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    named = docs.where(F.col("doc_id").isNotNull())
    repeats = find_repeats(named, window)
    places = repeats.groupBy("doc_id").agg(F.collect_list(F.struct("first", "count")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            for text, cuts in zip(batch.column("text"), batch.column("cuts")):
                words = text.as_py().encode().split() if text.is_valid else []
                total.append(len(words))
                if cuts.is_valid and len(cuts.values):
                    first, count = (pc.struct_field(cuts.values, [i]).to_numpy().astype(np.int64) for i in range(2))
                    held = first < len(words)
                    gone = covered(len(words), first[held], count[held] + window - 1)
                    words = [words[i] for i in np.flatnonzero(~gone)]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())],
                                  ["doc_id", "n_words", "n_removed", "text"])

    return docs.join(places, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, text string")


def digest(kept: DataFrame) -> DataFrame:
    """Replace the kept text by its SHA-256."""
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))

