"""Words, word hashes and n-gram hashes of document texts inside Arrow tasks.

A word is a maximal run of characters other than space and the ASCII controls
tab to carriage return.  Hashes are 64 bits wide and the same in every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at once in a task; a longer document is handled alone.
SLICE_BYTES = 4 << 20
# Odd multiplier of the polynomial hash over word hashes.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)


class Words(NamedTuple):
    """Word hashes of several documents; document ``i`` owns ``starts[i]:starts[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    texts: pa.Array

    def owners(self) -> np.ndarray:
        """The document number of every word."""
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds a bounded amount of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def hash_words(texts: pa.Array, lower: bool = False) -> Words:
    """Hash every word of ``texts`` (NULL: no words); ``lower`` folds A-Z first."""
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    flat = lists.flatten()
    filled = pc.greater(pc.binary_length(flat), 0)
    seen = np.concatenate([[0], np.cumsum(filled.to_numpy(zero_copy_only=False))])
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    flat = flat.filter(filled)
    coded = flat.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return Words(known[coded.indices.to_numpy()] if len(flat) else np.empty(0, np.uint64), seen[offsets], flat)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` consecutive words from every position that has them.

    Runs of doubling length are joined, so a long window costs a few passes.
    """
    size = len(hashes) - n + 1
    if size <= 0:
        return np.empty(0, np.uint64)
    out, done = None, 0
    run, length, power = hashes, 1, _BASE
    left = n
    with np.errstate(over="ignore"):
        while left:
            if left & 1:
                part = run[done:done + size]
                out = part.copy() if out is None else out * power + part
                done += length
            left >>= 1
            if left:
                run = run[:-length] * power + run[length:]
                length, power = 2 * length, power * power
        out = (out ^ (out >> np.uint64(32))) * _MIX
        return out ^ (out >> np.uint64(29))


def inside(starts: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Positions from which ``n`` words lie in one document."""
    size = max(0, len(owners) - n + 1)
    at = np.arange(size)
    return at[at + n <= starts[owners[:size] + 1]]


def covered(size: int, begins: np.ndarray, length) -> np.ndarray:
    """Which of ``size`` places lie in a stretch of ``length`` that starts at ``begins``."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, begins, 1)
    np.add.at(edge, np.minimum(begins + length, size), -1)
    return np.cumsum(edge[:-1]) > 0
