"""Rule-based quality filter on how much of a text repeats itself.

Besides simple counts, the filter measures which share of a document's
characters lies in word n-grams or lines that occurred earlier in it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerlens.llm.words import Words, covered, hash_words, inside, ngram_hashes, text_slices
from ledgerlens.session import ship_package

# Largest share of characters inside repeated n-grams, by n-gram length, and
# inside repeated lines: the published limits of the Gopher quality rules.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_SHARE_LIMIT = 0.30
LINE_CHARS_LIMIT = 0.20

_BLANK = " \t\n\x0b\x0c\r"
_OUTPUT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, repeated_ngram_share double, repeated_line_chars double")


def repeated_words(words: Words, owners: np.ndarray, n: int, first: bool) -> np.ndarray:
    """Which words lie in an n-gram that occurs twice or more in its document.

    ``first`` says whether an n-gram's first occurrence counts as well.
    """
    at = inside(words.starts, owners, n)
    keys = ngram_hashes(words.hashes, n)[at] if len(at) else np.empty(0, np.uint64)
    with np.errstate(over="ignore"):
        keys = keys ^ (owners[at].astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    hit = np.zeros(len(at), bool)
    hit[order[1:][same]] = True
    if first:
        hit[order[:-1][same]] = True
    return covered(len(words.hashes), at[hit], n)


def _per_doc(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[starts[1:]] - total[starts[:-1]]


def _lines(text: str | None) -> tuple[int, int, int, int]:
    """Lines with a word, those equal to an earlier one, and the characters of both."""
    lines = [x for x in (text or "").split("\n") if x.strip(_BLANK)]
    distinct = set(lines)
    chars = sum(map(len, lines))
    return len(lines), len(lines) - len(distinct), chars, chars - sum(map(len, distinct))


def measure(batch: pa.RecordBatch) -> list[np.ndarray]:
    texts = batch.column("text")
    words = hash_words(texts)
    owners, starts = words.owners(), words.starts
    length = pc.utf8_length(words.texts).to_numpy(zero_copy_only=False).astype(np.int64)
    n_words, chars = np.diff(starts), _per_doc(length, starts)
    symbols = pc.fill_null(pc.count_substring_regex(texts, "[#*$%&|<>]"), 0).to_numpy(zero_copy_only=False)
    n_repeat = _per_doc(repeated_words(words, owners, 3, first=True), starts)
    lines = np.array([_lines(t) for t in texts.to_pylist()], np.int64).reshape(-1, 4)
    failed = (n_words < 50) | (100 * n_repeat > 50 * n_words)
    worst, passed = np.zeros(len(texts)), ~failed
    for n, limit in NGRAM_LIMITS.items():
        share = _per_doc(length * repeated_words(words, owners, n, first=False), starts) / np.maximum(chars, 1)
        worst = np.maximum(worst, share)
        passed &= share <= limit
    line_chars = lines[:, 3] / np.maximum(lines[:, 2], 1)
    passed &= (lines[:, 1] <= LINE_SHARE_LIMIT * lines[:, 0]) & (line_chars <= LINE_CHARS_LIMIT)
    return [n_words, chars, symbols.astype(np.int64), lines[:, 1], n_repeat, failed, passed, worst, line_chars]


def apply_quality_rules(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the measured counts, ``base_failed`` and ``kept``.

    A text fails the base rules with fewer than 50 words or with over half of
    its words in repeated three-word windows.  One that passes them is kept if
    its repeated n-grams and lines cover no more than the limits above.  NULL
    and empty texts have no words, so they fail.  Repeated rows give repeated
    results; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", *(c.split()[0] for c in _OUTPUT.split(", "))]
        for part in text_slices(batches):
            yield pa.record_batch([part.column("doc_id"), *map(pa.array, measure(part))], names)

    return docs.select("doc_id", "text").mapInArrow(rate, f"doc_id {id_type}, {_OUTPUT}")
