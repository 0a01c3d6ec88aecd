"""Packing token ids of documents into sequences of equal capacity, with little padding.

Every document is cut into chunks of the capacity and a rest.  The histogram of
chunk lengths goes to a linear program whose columns are patterns: sets of
lengths that fit one sequence (cutting stock).  Whole copies of the patterns
become sequences; a chunk's rank among those of its length fixes its place, so
the ids are never shuffled to be packed.  Chunks that fit no full pattern are
laid end to end and cut where a sequence is full.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.llm.patterns import Pattern, solve_patterns
from ledgerlens.llm.store import broadcast_if_small, stored
from ledgerlens.llm.words import text_slices
from ledgerlens.session import ship_package

# The split pattern of byte-level BPE: contractions, letters, digits, other signs, white space.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No token spans a space that follows anything but white space.
_CUT = re.compile(r" (?<=\S )")
# Words kept with their ids per Python worker, and the longest such word.
_KEPT_WORDS, _KEPT_LENGTH = 1 << 19, 64
MAX_BROADCAST_OFFSETS = 1_000_000


class ByteEncoder(dict):
    """Token ids of texts under a byte-level BPE file; ids are 4 bytes each, little-endian.

    As a mapping it holds the ids of words with the space before them.
    """

    def __init__(self, spec: str):
        import tiktoken
        spec = json.loads(spec)
        kinds = [p["type"] for p in spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])]
        if spec["model"]["type"] != "BPE" or kinds != ["ByteLevel"] or spec.get("normalizer"):
            raise ValueError("not a plain byte-level BPE file")
        # Such files write each byte as a printable character: itself, or the next one from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in shown}
        byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self._bpe = tiktoken.Encoding("bytes", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def _ids(self, text: str) -> bytes:
        return np.array(self._bpe.encode(text, allowed_special="all"), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self._ids(" " + word)
        if len(word) <= _KEPT_LENGTH and len(self) < _KEPT_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        first, *words = _CUT.split(text)
        return self._ids(first) + b"".join(map(self.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(spec: str) -> ByteEncoder:
    """The encoder of a file's content, kept with its words while the Python worker lives."""
    return ByteEncoder(spec)


def token_chunks(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's ids and ``end_id``, cut after each ``capacity`` ids: one row per chunk.

    ``part`` and ``nth`` number the chunks of one length within each task.
    """
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = f.read()
    encoder(spec)  # an unfit file fails here, not in the tasks
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, seen = encoder(spec).encode, TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in text_slices(batches):
            rows, starts, totals, nth, chunks = [], [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = encode(text or "") + end
                for at in range(0, len(ids), step):
                    chunk = ids[at:at + step]
                    rows.append(row)
                    starts.append(at // 4)
                    totals.append(len(ids) // 4)
                    nth.append(seen[len(chunk) // 4])
                    seen[len(chunk) // 4] += 1
                    chunks.append(chunk)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").take(pa.array(rows)), "start": pa.array(starts, pa.int64()),
                "doc_tokens": pa.array(totals, pa.int64()), "part": pa.array([part] * len(rows), pa.int32()),
                "nth": pa.array(nth, pa.int64()), "size": pa.array([len(c) // 4 for c in chunks], pa.int32()),
                "ids": pa.array(chunks, pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, start long, doc_tokens long, part int, nth long, size int, ids binary")


def lay_out(patterns: list[Pattern], loose: dict[int, int], capacity: int) -> tuple[pd.DataFrame, int, int]:
    """Where the chunks of each length go, by their rank: the places, and the first sequence and length of the loose part.

    Ranks ``first`` to ``last`` of length ``size`` fill ``per`` places in each of consecutive sequences,
    from position ``at`` on.  Loose chunks (``per`` 0) follow each other end to end from position ``at``.
    """
    taken, rows, sequence = dict.fromkeys(range(capacity + 1), 0), [], 0
    for pattern, copies in patterns:
        at = 0
        for size, per in pattern.items():
            rows.append((size, taken[size], taken[size] + per * copies, per, sequence, at))
            taken[size] += per * copies
            at += per * size
        sequence += copies
    at = 0
    for size, n in loose.items():
        rows.append((size, taken[size], taken[size] + n, 0, sequence, at))
        at += n * size
    return pd.DataFrame(rows, columns=["_size", "first", "last", "per", "sequence", "at"]).astype("int64"), sequence, at


def pack_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 1,
                   max_padding: int = 4) -> DataFrame:
    """Pack all documents; one row per piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``start`` counts the document's ids before the piece, ``offset`` those of
    the sequence before it.  ``ids`` are little-endian unsigned 32-bit numbers.
    A sequence lacks at most ``max_padding`` ids of its capacity; what is left
    over at the end goes to sequences whose lengths are powers of two.

    A NULL or empty text is the end id alone.  Rows that share a doc_id, NULL
    included, are packed as separate documents.  Other columns are ignored; an
    empty table gives no rows.
    """
    spark = docs.sparkSession
    chunks = stored(token_chunks(docs, tokenizer_file, capacity, end_id), "chunks")
    counts = stored(chunks.groupBy("part", "size").count(), "chunk-counts")
    # One row per length, so at most ``capacity`` of them.
    histogram = {r["size"]: r["n"] for r in counts.groupBy("size").agg(F.sum("count").alias("n")).collect()}
    places, loose_from, loose_size = lay_out(*solve_patterns(histogram, capacity, max_padding), capacity)
    if places.empty:
        return chunks.select("doc_id", "start", F.lit(0).cast("long").alias("length"), "ids", "doc_tokens",
                             F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("part").alias("_part"), F.col("size").alias("_of"),
                           F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    before = broadcast_if_small(stored(before, "chunk-ranks"), MAX_BROADCAST_OFFSETS)
    ranked = chunks.join(before, (F.col("part") == F.col("_part")) & (F.col("size") == F.col("_of")))
    ranked = ranked.withColumn("rank", F.col("_before") + F.col("nth"))
    # The places depend on the capacity alone in number, not on the documents.
    placed = ranked.join(F.broadcast(spark.createDataFrame(places)), (F.col("size") == F.col("_size"))
                         & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("last")))

    nth = F.col("rank") - F.col("first")
    whole = F.array(F.struct(
        F.lit(0).cast("long").alias("skip"), F.col("size").cast("long").alias("length"),
        (F.col("sequence") + F.floor(nth / F.col("per"))).alias("sequence_id"),
        (F.col("at") + nth % F.col("per") * F.col("size")).alias("offset")))
    # Loose chunks lie on one line, cut at every full sequence and, in the last one, into powers of two.
    full = loose_size // capacity
    edges, left = [full * capacity], loose_size % capacity
    for power in (1 << p for p in reversed(range(capacity.bit_length()))):
        if left & power:
            edges.append(edges[-1] + power)
    begin = F.col("at") + nth * F.col("size")
    end = begin + F.col("size")
    spans = F.concat(
        F.transform(F.sequence(F.floor(begin / capacity), F.floor((end - 1) / capacity)), lambda k: F.struct(
            k.alias("number"), (k * capacity).alias("low"),
            F.least((k + 1) * capacity, F.lit(full * capacity)).alias("high"))),
        F.array(*[F.struct(F.lit(full + i).cast("long").alias("number"), F.lit(a).cast("long").alias("low"),
                           F.lit(b).cast("long").alias("high")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])
        if left else F.array().cast("array<struct<number:bigint,low:bigint,high:bigint>>"))
    cut = F.transform(F.filter(spans, lambda s: F.greatest(s["low"], begin) < F.least(s["high"], end)), lambda s: F.struct(
        (F.greatest(s["low"], begin) - begin).alias("skip"),
        (F.least(s["high"], end) - F.greatest(s["low"], begin)).alias("length"),
        (F.lit(loose_from) + s["number"]).alias("sequence_id"),
        (F.greatest(s["low"], begin) - s["low"]).alias("offset")))
    pieces = placed.select("doc_id", "start", "doc_tokens", "ids",
                           F.explode(F.when(F.col("per") > 0, whole).otherwise(cut)).alias("piece"))
    skip, length = F.col("piece.skip"), F.col("piece.length")
    return pieces.select(
        "doc_id", (F.col("start") + skip).alias("start"), length.alias("length"),
        F.substring("ids", (4 * skip + 1).cast("int"), (4 * length).cast("int")).alias("ids"), "doc_tokens",
        F.col("piece.sequence_id").alias("sequence_id"), F.col("piece.offset").alias("offset"))
