import random

import numpy as np

from ledgerlens.llm.language_id import identify_languages, label_spans, train_languages
from tests.llm.samples import frame

# Made-up vocabularies of three languages, one in another script.
WORDS = {"aa": "kato lumi sora tevi nalo".split(), "bb": "grint stulk brand worst kelp".split(),
         "cc": "мир дом река лес поле".split()}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) for _ in range(n))


def test_spans_and_odd_texts(spark):
    rng = random.Random(5)
    langs = [rng.choice(list(WORDS)) for _ in range(60)] + [None]
    model = train_languages(frame(spark, [text(rng, x, 30) if x else None for x in langs], langs))
    mixed = text(rng, "aa", 20) + " " + text(rng, "bb", 60) + " kato " + text(rng, "bb", 10)
    texts = [text(rng, "aa", 8), text(rng, "cc", 8), mixed, None, "", "12 -- 34!", "Река", "kato " * 20_000]
    rows = identify_languages(frame(spark, texts), model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["aa", "cc", "bb", "und", "und", "und", "cc", "aa"]
    assert rows[2]["spans"] == 2 and 0.6 < rows[2]["score"] < 0.95
    assert [r["score"] for r in rows[3:6]] == [0, 0, 0]


def test_spans_cover_the_text_in_order(spark):
    rng = random.Random(7)
    langs = list(WORDS) * 20
    model = train_languages(frame(spark, [text(rng, x, 30) for x in langs], langs))
    parts = [("aa", text(rng, "aa", 20)), ("cc", text(rng, "cc", 9).replace(" ", " \n ")), ("aa", text(rng, "aa", 12))]
    whole = "\t ".join(part for _, part in parts)
    texts = [f"  {whole} \n", whole, f" {parts[0][1]}  ", "12 34", None]
    rows = identify_languages(frame(spark, texts), model).orderBy("doc_id").collect()
    got = [[(s["lang"], t[s["start"]:s["start"] + s["length"]]) for s in r["labelled_spans"]] for t, r in zip(texts, rows)]
    assert got == [parts, parts, parts[:1], [], []]
    assert [r["spans"] for r in rows] == [3, 3, 1, 0, 0]


def test_nothing_learned(spark):
    docs = frame(spark, ["some text", None])
    model = train_languages(docs.where("lang is not null"))
    assert [r["lang_pred"] for r in identify_languages(docs, model).collect()] == ["und", "und"]


def test_path_is_the_best_one():
    rng = np.random.default_rng(2)
    starts = np.array([0, 6, 6, 11])
    scores = -rng.random((11, 3)) * 4

    def cost(path, own):
        return sum(own[i][x] for i, x in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))

    label = label_spans(scores, starts, 2.0)
    for a, b in zip(starts, starts[1:]):
        own, paths = scores[a:b], [()]
        for _ in range(b - a):
            paths = [(*p, x) for p in paths for x in range(3)]
        assert np.isclose(cost(label[a:b], own), max(cost(p, own) for p in paths))


def test_many_languages_keep_their_numbers():
    scores = np.full((3, 300), -5.0)
    scores[:, [150, 299, 299]] = 0.0
    scores[0, 299] = scores[1, 150] = scores[2, 150] = -9.0
    assert label_spans(scores, np.array([0, 1, 3]), 1.0).tolist() == [150, 299, 299]


def test_marks_without_a_letter_are_no_language(spark):
    langs = ["aa", "bb"] * 5
    model = train_languages(frame(spark, [f"kato {x}" for x in langs], langs))
    got = identify_languages(frame(spark, ["❤️ \U0001F600", "́", "é"]), model).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["score"]) for r in got[:2]] == [("und", 0), ("und", 0)]
    assert got[2]["lang_pred"] in ("aa", "bb")
