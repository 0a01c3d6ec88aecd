"""Corpus-wide term counts, and per-document sums of term weights.

Each distinct term is weighed once for the whole corpus.  A document's sums
then come from joining its term frequencies with those weights.  The most
frequent terms, a bounded number, go to every task; all others are joined
through a shuffle, so no term is left out and none of them is a hot key.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

Split = Callable[[str], list[bytes]]

# Terms that a task gathers before it passes their counts on.
FLUSH_TERMS = 400_000


def count_terms(docs: DataFrame, split: Split) -> DataFrame:
    """Count every term of ``docs`` (columns text, counted): ``term``, ``n`` in all rows, ``c`` in counted rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {True: Counter(), False: Counter()}

        def flush():
            for counted, counts in found.items():
                if counts:
                    n = pa.array(counts.values(), pa.int64())
                    yield pa.record_batch([pa.array(counts.keys(), pa.binary()), n,
                                           n if counted else pa.array(np.zeros(len(counts), np.int64))],
                                          ["term", "n", "c"])
                    counts.clear()

        for batch in batches:
            for text, counted in zip(batch.column("text"), batch.column("counted").to_pylist()):
                if text.is_valid:
                    found[bool(counted)].update(split(text.as_py()))
                if len(found[True]) + len(found[False]) > FLUSH_TERMS:
                    yield from flush()
        yield from flush()

    parts = docs.select("text", "counted").mapInArrow(count, "term binary, n long, c long")
    return parts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("c").alias("c"))


def frequent_floor(terms: DataFrame, max_terms: int) -> int:
    """The smallest power of two such that at most ``max_terms`` terms occur that often."""
    bands = terms.groupBy(F.floor(F.log2("n")).cast("int").alias("band")).count().collect()
    floor, total = 2 ** 62, 0
    for band, size in sorted(bands, reverse=True):
        total += size
        if total > max_terms:
            break
        floor = 2 ** band
    return floor


class _Index(dict):
    """Row numbers of frequent terms; any other term gets the row past them."""

    def __missing__(self, term: bytes) -> int:
        return len(self)


def sum_weights(docs: DataFrame, split: Split, weights: DataFrame, names: list[str],
                max_frequent: int, in_order: Callable | None = None) -> DataFrame:
    """Sum the weights ``names`` over all terms of each document.

    ``docs`` has doc_id and text; ``weights`` is a stored table with ``term``,
    ``n`` and the named columns, and holds every term of ``docs``.  Rows that
    share a doc_id are parts of one document.  Also returns the number of
    ``terms`` and of UTF-8 ``bytes``.  ``in_order`` may add a sum that depends
    on the order of the terms, as ``ordered``: it gets the frequent terms once
    per task, and returns a function of a text's term numbers.
    """
    spark = docs.sparkSession
    floor = frequent_floor(weights, max_frequent)
    top = weights.where(F.col("n") >= floor).select("term", *names).toArrow()
    table = np.column_stack([np.append(top[c].to_numpy(), 0.0) for c in names]).astype(float)
    shared = spark.sparkContext.broadcast((top["term"].to_pylist(), table))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    fields = ", ".join(f"{c} double" for c in names)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_terms, weight = shared.value
        index = _Index(zip(top_terms, range(len(top_terms))))
        rest = len(top_terms)
        rate = in_order(top_terms) if in_order else lambda at: 0.0
        for batch in batches:
            sums, ordered, sizes, rare, owner, times = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                terms = split(text.as_py()) if text.is_valid else []
                at = np.fromiter(map(index.__getitem__, terms), np.int64, len(terms))
                sums.append(weight[at].sum(axis=0))
                ordered.append(rate(at))
                sizes.append(len(terms))
                for term, n in Counter(terms[j] for j in np.flatnonzero(at == rest)).items():
                    rare.append(term)
                    owner.append(row)
                    times.append(n)
            ids, none = batch.column("doc_id"), len(rare)
            lengths = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
            # One row per document, with a key of its own so that they spread
            # over the join, then one for each of its other terms.
            keys = [b"row %d" % i for i in range(batch.num_rows)]
            sums = np.array(sums).reshape(-1, len(names))
            yield pa.record_batch(
                [pa.concat_arrays([ids, ids.take(pa.array(owner, pa.int64()))]), pa.array(keys + rare, pa.binary()),
                 pa.array([0] * len(keys) + times, pa.int64()), pa.array(sizes + [0] * none, pa.int64()),
                 pa.array(lengths + [0] * none, pa.int64()), pa.array(ordered + [0.0] * none, pa.float64()),
                 *(pa.array(np.append(sums[:, i], np.zeros(none))) for i in range(len(names)))],
                ["doc_id", "key", "times", "terms", "bytes", "ordered", *names])

    rows = docs.select("doc_id", "text").mapInArrow(
        add_up, f"doc_id {id_type}, key binary, times long, terms long, bytes long, ordered double, {fields}")
    others = weights.where(F.col("n") < floor).select("term", *(F.col(c).alias(f"w_{c}") for c in names))
    joined = rows.join(others, (F.col("key") == F.col("term")) & (F.col("times") > 0), "left")
    return joined.groupBy("doc_id").agg(
        F.sum("terms").alias("terms"), F.sum("bytes").alias("bytes"),
        F.sum("ordered").alias("ordered"),
        *(F.sum(F.col(c) + F.coalesce(F.col("times") * F.col(f"w_{c}"), F.lit(0.0))).alias(c) for c in names))
