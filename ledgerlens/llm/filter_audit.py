"""How document filters interact: what each removes, alone and after others, in every order.

Filters that read one text give a bit mask per document.  The last filter finds
texts that an earlier document has too: full texts go into compressed tries
whose ends hold the smallest doc_id.  Each task first does so with the texts it
reads, so a text passes on once per task however many copies it has; then the
texts are dealt by ranges of their prefixes and the tries are built again.
All orders of the filters follow from the number of documents with each mask.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.words import text_slices
from ledgerlens.session import ship_package

_WORD = re.compile(rb"[^\x20\t-\r]+")
# Text from which words are read one by one instead of all at once.
_LONG_TEXT = 1 << 20
_UPPER, _NOT_FIRST = bytes(range(65, 91)), bytes(range(0x80, 0xC0))
_SYMBOL = re.compile(rb"[#$%&*|]")

# Texts that a task holds before it passes them on, and those of one range.
HELD_BYTES, RANGE_BYTES = 64 << 20, 16 << 20
# Ranges known to every task; larger corpora divide each of them by a hash of the text.
MAX_RANGES = 4096
PREFIX_BYTES = 256

# What is known of a document besides its text: its part of the corpus and its mask.
Row = tuple[str, int]


def text_filters(text: bytes) -> int:
    """Bits of the filters that a text fails: few words, repeated words, capitals, symbols."""
    if len(text) < _LONG_TEXT:
        words = text.split()
        n, distinct = len(words), len(set(words))
    else:
        seen = Counter(m.group() for m in _WORD.finditer(text))
        n, distinct = seen.total(), len(seen)
    capitals = len(text) - len(text.translate(None, _UPPER))
    characters = len(text.translate(None, _NOT_FIRST))
    return ((n < 100) | (100 * distinct < 80 * n) << 1 | (100 * capitals > 10 * characters) << 2
            | bool(_SYMBOL.search(text)) << 3)


class _Node:
    __slots__ = ("label", "children", "first", "rows")

    def __init__(self, label: bytes):
        self.label, self.children, self.first, self.rows = label, {}, None, None


def _shared(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class TextTrie:
    """A compressed trie of texts; each text's end holds the smallest id seen with it, and that id's rows."""

    def __init__(self):
        self.root, self.size = _Node(b""), 0

    def _end(self, text: bytes) -> _Node:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                self.size += len(text) - at
                child = node.children[text[at]] = _Node(text[at:])
                return child
            if not text.startswith(child.label, at):
                n = _shared(child.label, text[at:at + len(child.label)])
                fork = node.children[text[at]] = _Node(child.label[:n])
                child.label = child.label[n:]
                fork.children[child.label[0]] = child
                child = fork
            node, at = child, at + len(child.label)
        return node

    def add(self, text: bytes, doc_id, row: Row, n: int = 1) -> Iterator[tuple]:
        """Insert ``n`` rows; yield those now known to repeat a smaller id's text, as (id, row, n)."""
        end = self._end(text)
        if end.rows is not None and doc_id > end.first:
            yield doc_id, row, n
            return
        if end.rows is None or doc_id < end.first:
            for old, count in (end.rows or {}).items():
                yield end.first, old, count
            end.first, end.rows = doc_id, {}
        end.rows[row] = end.rows.get(row, 0) + n

    def firsts(self) -> Iterator[tuple]:
        """Every text with its smallest id: (text, id, row, n)."""
        stack = [(self.root, b"")]
        while stack:
            node, before = stack.pop()
            text = before + node.label
            for row, n in (node.rows or {}).items():
                yield text, node.first, row, n
            stack += [(child, text) for child in node.children.values()]


def prefix_edges(sample: list[tuple[bytes, int]], ranges: int) -> list[bytes]:
    """Prefixes that cut the texts into about equal ranges, each as short as tells it from the text before.

    Where texts are alike over the whole prefix an edge repeats, and their hashes choose between its ranges.
    """
    texts = sorted(set(sample))
    edges = []
    for i in range(1, ranges):
        at = i * len(texts) // ranges
        if at:
            before, text = texts[at - 1][0], texts[at][0]
            edges.append(text[:_shared(before, text) + 1])
    return edges


def range_of(text: bytes, edges: list[bytes], splits: int) -> int:
    """The range a text belongs to; equal texts share it."""
    prefix, code = text[:PREFIX_BYTES], zlib.crc32(text)
    low = bisect_left(edges, prefix)
    low += code % (bisect_right(edges, prefix) - low + 1)
    return low * splits + code // 4096 % splits


def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    """Rows of (bin, text, doc_id, (part, mask), n); without a text they are settled."""
    bins, texts, ids, known, n = zip(*rows)
    return pa.record_batch({
        "bin": pa.array(bins, pa.int64()), "text": pa.array(texts, pa.binary()), "doc_id": pa.array(ids, kind),
        "part": pa.array([k[0] for k in known], pa.string()), "mask": pa.array([k[1] for k in known], pa.int32()),
        "n": pa.array(n, pa.int64())})


def filter_masks(docs: DataFrame, filters: Callable[[bytes], int], repeated: int) -> DataFrame:
    """The filters each document fails, as bits: doc_id, part, mask, n (rows alike in these).

    ``filters`` judges a text; the bit ``repeated`` marks texts that a document
    with a smaller doc_id has as well.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    whole = -(-size // RANGE_BYTES) or 1
    ranges = min(whole, MAX_RANGES)
    splits = -(-whole // ranges)
    # The sample only balances the ranges; its size depends on their number.
    sample = (docs.select(F.xxhash64("doc_id").alias("draw"), F.xxhash64("text").alias("code"),
                          F.substring(F.encode("text", "UTF-8"), 1, PREFIX_BYTES).alias("prefix"))
                  .orderBy("draw", "code").limit(16 * ranges).collect()) if ranges > 1 else []
    edges = prefix_edges([(bytes(r["prefix"]), r["code"]) for r in sample], ranges)

    def first_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TextTrie()

        def held() -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for text, *known in trie.firsts():
                rows.append((range_of(text, edges, splits), text, *known))
                size += len(text)
                if size > 4 << 20:
                    yield _batch(rows, kind)
                    rows, size = [], 0
            if rows:
                yield _batch(rows, kind)

        for batch in text_slices(batches):
            kind, settled = batch.schema.field("doc_id").type, []
            texts = pc.cast(batch.column("text"), pa.binary()).to_pylist()
            for i, (doc_id, part, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("part").to_pylist(), texts)):
                row = part, filters(text)
                if doc_id is None:
                    settled.append((i, None, None, row, 1))
                else:
                    settled += [(i, None, a, (b[0], b[1] | repeated), n) for a, b, n in trie.add(text, doc_id, row)]
            if settled:
                yield _batch(settled, kind)
            if trie.size > HELD_BYTES:
                yield from held()
                trie = TextTrie()
        if trie.root.children or trie.root.rows:
            yield from held()

    def last_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, kind = TextTrie(), None
        for batch in batches:
            kind, rows = batch.schema.field("doc_id").type, []
            for r in zip(*(batch.column(c).to_pylist() for c in ("text", "doc_id", "part", "mask", "n"))):
                text, doc_id, part, mask, n = r
                if text is None:
                    rows.append((0, None, doc_id, (part, mask), n))
                else:
                    rows += [(0, None, a, (b[0], b[1] | repeated), m) for a, b, m in trie.add(text, doc_id, (part, mask), n)]
            if rows:
                yield _batch(rows, kind).select(["doc_id", "part", "mask", "n"])
        rows = []
        for _, *known in trie.firsts():
            rows.append((0, None, *known))
            if len(rows) == 1 << 14:
                yield _batch(rows, kind).select(["doc_id", "part", "mask", "n"])
                rows = []
        if rows:
            yield _batch(rows, kind).select(["doc_id", "part", "mask", "n"])

    narrow = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part string, mask int, n long"
    return (docs.mapInArrow(first_tries, f"bin long, text binary, {narrow}")
                .repartition(ranges * splits, "bin").mapInArrow(last_tries, narrow))


def audit_orders(masks: pd.DataFrame, names: str) -> pd.DataFrame:
    """Every order of the filters ``names`` over one part's mask counts (mask, n, good, toxic)."""
    counts = np.zeros((1 << len(names), 3), np.int64)
    counts[masks["mask"]] = masks[["n", "good", "toxic"]]
    mask, bit = np.arange(len(counts)), {name: 1 << i for i, name in enumerate(names)}
    rows, total = [], Counter()
    for order in permutations(names):
        before = 0
        for step, name in enumerate(order, 1):
            fails, gone = mask & bit[name] > 0, mask & before > 0
            removed, good, toxic = counts[fails & ~gone].sum(0)
            before |= bit[name]
            total[name] += removed
            rows.append(("".join(order), step, counts[mask & before == 0, 0].sum(), removed, counts[fails & gone, 0].sum(),
                         counts[bit[name], 0], good, toxic))
    out = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    out["shapley"] = [total[order[step - 1]] for order, step in zip(out["filter_order"], out["step"])]
    return out


def audit_filters(docs: DataFrame, labels: DataFrame, filters: Callable[[bytes], int] = text_filters,
                  names: str = "ABCDE") -> DataFrame:
    """What each filter removes in every order of the filters, for each language (``part``).

    ``filters`` gives a text's failures as bits in the order of ``names``; the
    last name stands for texts that a smaller doc_id has too.  ``labels`` tells
    which documents are good (quality 1) or toxic; a doc_id with several rows
    there counts as good or toxic if one of them says so.

    A NULL text is an empty one and a NULL language the part "".  Rows that
    share a doc_id are documents of their own and do not repeat each other; a
    document without doc_id repeats none and is repeated by none.  Further
    columns are ignored, and an empty table gives no rows.
    """
    masks = filter_masks(docs, filters, 1 << len(names) - 1)
    known = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("bad"))
    reduced = (masks.join(known, F.col("doc_id") == F.col("labelled"), "left").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.col("n") * F.col("good")), F.lit(0)).alias("good"),
        F.coalesce(F.sum(F.col("n") * F.col("bad")), F.lit(0)).alias("toxic")))

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        out = audit_orders(rows, names)
        out.insert(0, "part", key[0])
        return out

    # A part has one row per mask at most.
    return reduced.groupBy("part").applyInPandas(audit, (
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long"))
