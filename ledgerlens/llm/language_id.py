"""Language identification by spans: scripts narrow the candidates, words score them, Viterbi labels.

The model is learned from labelled documents: how often each word and each
letter trigram occurs in each language, and which scripts a language is
written in.  A text's words are then labelled by the cheapest path in which
changing the language between two words costs a penalty, so that a foreign
word does not break a span but a foreign sentence does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.terms import FLUSH_TERMS, frequent_floor
from ledgerlens.llm.words import text_slices
from ledgerlens.session import ship_package

# First code points of the blocks in which the common scripts begin; a letter
# belongs to the last one at or before it.
SCRIPT_STARTS = {
    0x0041: "latin", 0x0370: "greek", 0x0400: "cyrillic", 0x0530: "armenian", 0x0590: "hebrew", 0x0600: "arabic",
    0x0900: "devanagari", 0x0980: "bengali", 0x0A00: "gurmukhi", 0x0A80: "gujarati", 0x0B80: "tamil",
    0x0C00: "telugu", 0x0E00: "thai", 0x10A0: "georgian", 0x1100: "hangul", 0x1E00: "latin", 0x1F00: "greek",
    0x3040: "kana", 0x3100: "han", 0xAC00: "hangul", 0xF900: "han", 0xFB00: "latin", 0xFE70: "arabic",
}
_STARTS = np.array(list(SCRIPT_STARTS))
_SCRIPTS = list(SCRIPT_STARTS.values())
# A language is a candidate for a script that at least this share of its words use.
MIN_SCRIPT_SHARE = 0.001
TRIGRAM_BUCKETS = 1 << 15
_NOT_LETTERS = r"[^\p{L}\p{M}]+"
SPANS = pa.list_(pa.struct([("lang", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))


def word_forms(words: pa.Array) -> pa.Array:
    """The letters of each word with their marks, lower-cased; empty without a letter."""
    forms = pc.utf8_lower(pc.replace_substring_regex(words, _NOT_LETTERS, ""))
    return pc.if_else(pc.match_substring_regex(forms, r"\p{L}"), forms, "")


def scripts_of(forms: pa.Array) -> np.ndarray:
    """The script of each word's first letter; empty without a letter."""
    first = pc.utf8_slice_codeunits(forms, 0, 1).dictionary_encode()
    names = [_SCRIPTS[max(0, int(np.searchsorted(_STARTS, ord(c), "right")) - 1)] if c else ""
             for c in first.dictionary.to_pylist()]
    return np.array(names, object)[first.indices.to_numpy()] if len(forms) else np.empty(0, object)


def trigram_buckets(forms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the byte trigrams of all words, their ends included, and the word of each."""
    closed = pc.binary_join_element_wise("^", forms, "$", "")
    size = pc.binary_length(closed).to_numpy(zero_copy_only=False).astype(np.int64)
    data = np.frombuffer("".join(closed.to_pylist()).encode(), np.uint8).astype(np.int64)
    word, end = np.repeat(np.arange(len(size)), size), np.repeat(np.cumsum(size), size)
    at = np.flatnonzero(np.arange(len(data)) + 3 <= end)
    code = (data[at] << 16) | (data[at + 1] << 8) | data[at + 2]
    return (code * 0x9E3779B1 >> 13) % TRIGRAM_BUCKETS, word[at]


class LanguageModel(NamedTuple):
    langs: list[str]
    words: list[str]             # frequent words, in the order of word_scores
    word_scores: np.ndarray      # log probability by word and language
    trigram_scores: np.ndarray   # log probability by bucket and language
    scripts: dict[str, np.ndarray]  # which languages are written in a script


def _log_share(counts: np.ndarray, smooth: float) -> np.ndarray:
    return np.log((counts + smooth) / (counts.sum(axis=0) + smooth * len(counts)))


def train_languages(labelled: DataFrame, max_words: int = 100_000) -> LanguageModel:
    """Learn from all rows with a text and a lang; ``max_words`` bounds the words kept by name."""
    spark = labelled.sparkSession
    ship_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                found.setdefault(lang, Counter()).update(text.as_py().split())
            if sum(map(len, found.values())) > FLUSH_TERMS:
                yield from flush(found)
        yield from flush(found)

    def flush(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in found.items():
            forms = word_forms(pa.array(words.keys(), pa.string()))
            rows = pa.record_batch([pa.array([lang] * len(forms), pa.string()), forms,
                                    pa.array(words.values(), pa.int64())], ["lang", "word", "n"])
            yield rows.filter(pc.not_equal(forms, ""))
        found.clear()

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, np.ndarray] = {}
        scripts: Counter = Counter()
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                own = batch.filter(pc.equal(batch.column("lang"), lang))
                counts = np.bincount(trigram_buckets(own.column("word"))[0], minlength=TRIGRAM_BUCKETS)
                grams[lang] = grams.get(lang, 0.0) + counts
                for script, n in zip(scripts_of(own.column("word")), own.column("n").to_pylist()):
                    scripts[lang, script] += n
        for lang, counts in grams.items():
            used = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(used)), pa.array([None] * len(used), pa.string()),
                                   pa.array(used, pa.int32()), pa.array(counts[used])], ["lang", "script", "bucket", "n"])
        for (lang, script), n in scripts.items():
            yield pa.record_batch([pa.array([lang]), pa.array([script]), pa.array([-1], pa.int32()),
                                   pa.array([float(n)])], ["lang", "script", "bucket", "n"])

    rows = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    words = stored(rows.mapInArrow(count, "lang string, word string, n long")
                       .groupBy("word", "lang").agg(F.sum("n").alias("n")), "language-words")
    floor = frequent_floor(words, max_words)
    top = words.where(F.col("n") >= floor).toPandas()
    parts = (words.mapInArrow(summarise, "lang string, script string, bucket int, n double")
                  .groupBy("lang", "script", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(parts["lang"].unique())
    column = {lang: i for i, lang in enumerate(langs)}
    names = {w: i for i, w in enumerate(sorted(top["word"].unique()))}
    counts = np.zeros((len(names) + 1, len(langs)))
    counts[top["word"].map(names), top["lang"].map(column)] = top["n"]
    grams = np.zeros((TRIGRAM_BUCKETS, len(langs)))
    named = parts["bucket"] >= 0
    grams[parts["bucket"][named], parts["lang"][named].map(column)] = parts["n"][named]
    scripts = {}
    for lang, script, n in parts.loc[~named, ["lang", "script", "n"]].itertuples(index=False):
        total = parts.loc[~named & (parts["lang"] == lang), "n"].sum()
        scripts.setdefault(script, np.zeros(len(langs), bool))[column[lang]] = n >= MIN_SCRIPT_SHARE * total
    return LanguageModel(langs, list(names), _log_share(counts, 0.5), _log_share(grams, 0.5), scripts)


def score_words(model: LanguageModel, forms: pa.Array) -> np.ndarray:
    """Log probability of each word by language, its best language at 0; all 0 if it has no letter."""
    if not model.langs:
        return np.zeros((len(forms), 1))
    bucket, word = trigram_buckets(forms)
    scores = np.column_stack([np.bincount(word, column[bucket], len(forms)) for column in model.trigram_scores.T])
    row = pc.fill_null(pc.index_in(forms, value_set=pa.array(model.words, pa.string())), -1).to_numpy()
    scores[row >= 0] = model.word_scores[row[row >= 0]]
    scripts = scripts_of(forms)
    for script, allowed in model.scripts.items():
        if allowed.any() and not allowed.all():
            scores[np.ix_(scripts == script, ~allowed)] = -1e9
    scores[scripts == ""] = 0.0
    return np.maximum(scores - scores.max(axis=1, keepdims=True), -20.0)


def label_spans(scores: np.ndarray, starts: np.ndarray, penalty: float) -> np.ndarray:
    """Best language of every word; ``scores`` holds the words of all documents in turn.

    The words at the same place of all documents advance together, longest
    document first, so those that have ended drop off the end.
    """
    size = np.diff(starts)
    order = np.argsort(-size, kind="stable")
    begin, longest = starts[:-1][order], int(size.max(initial=0))
    alive = len(size) - np.searchsorted(np.sort(size), np.arange(longest), "right")
    langs = scores.shape[1]
    came = np.zeros(scores.shape, np.min_scalar_type(langs))
    best = np.zeros((len(size), langs))
    stay = np.arange(langs)
    for t in range(longest):
        n = alive[t]
        prior = best[:n]
        top = prior.argmax(axis=1)
        switched = prior[np.arange(n), top][:, None] - penalty
        at = begin[:n] + t
        came[at] = np.where(prior >= switched, stay, top[:, None])
        best[:n] = np.maximum(prior, switched) + scores[at]
    label = np.zeros(len(scores), np.int64)
    now = best.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = alive[t]
        at = begin[:n] + t
        label[at] = now[:n]
        now[:n] = came[at, now[:n]]
    return label


def locate_spans(text: str, words: list[str], turns: list[int]) -> list[tuple[int, int]]:
    """Start and length, in characters, of the spans of ``text`` whose first words are at 0 and at each of ``turns``."""
    if not turns:
        start = len(text) - len(text.lstrip())
        return [(start, len(text.strip()))]
    starts, end = [], 0
    for word in words:
        starts.append(text.index(word, end))
        end = starts[-1] + len(word)
    filled = [i for i, word in enumerate(words) if word]
    first, last = [filled[0], *turns], [*(t - 1 for t in turns), filled[-1]]
    return [(starts[a], starts[b] + len(words[b]) - starts[a]) for a, b in zip(first, last)]


def identify_languages(docs: DataFrame, model: LanguageModel, penalty: float = 6.0) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``lang_pred``, its ``score``, the number of ``spans`` and the spans.

    ``lang_pred`` is the language whose spans hold the most letters and
    ``score`` their share.  ``labelled_spans`` lists each span's language with
    its start and length in characters, in the order of the text.  A text that
    is NULL, empty or without a letter is ``und`` with score 0 and no spans,
    and so is every text if nothing was learned.
    Ties go to the language that sorts first.  Repeated rows give repeated
    results; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(*shared.value)
        langs, n_langs = np.array([*model.langs, "und"], object), max(1, len(model.langs))
        for part in text_slices(batches):
            texts = pc.fill_null(part.column("text"), "")
            lists = pc.utf8_split_whitespace(texts)
            starts = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            coded = lists.flatten().dictionary_encode()
            forms, at = word_forms(coded.dictionary), coded.indices.to_numpy()
            letters = pc.utf8_length(forms).to_numpy(zero_copy_only=False)[at]
            label = label_spans(score_words(model, forms)[at], starts, penalty)
            owner = np.repeat(np.arange(len(texts)), np.diff(starts))
            held = np.bincount(owner * n_langs + label, letters, len(texts) * n_langs).reshape(-1, n_langs)
            total, best = held.sum(axis=1), held.argmax(axis=1)
            told = (total > 0) & bool(model.langs)
            turn = 1 + np.flatnonzero((label[1:] != label[:-1]) & (owner[1:] == owner[:-1]))
            turns = np.searchsorted(turn, starts)
            found = []
            for i in range(len(texts)):
                begins = turn[turns[i]:turns[i + 1]]
                places = locate_spans(texts[i].as_py(), lists[i].as_py() if len(begins) else [],
                                      (begins - starts[i]).tolist()) if told[i] else []
                found.append([{"lang": model.langs[label[at]], "start": start, "length": length}
                              for at, (start, length) in zip([starts[i], *begins], places)])
            share = np.where(told, held.max(axis=1) / np.maximum(total, 1), 0.0)
            yield pa.record_batch([part.column("doc_id"), pa.array(langs[np.where(told, best, -1)], pa.string()),
                                   pa.array(share), pa.array(np.where(told, np.diff(turns) + 1, 0)),
                                   pa.array(found, SPANS)],
                                  ["doc_id", "lang_pred", "score", "spans", "labelled_spans"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, spans long, "
                 "labelled_spans array<struct<lang: string, start: int, length: int>>")
