import hashlib

import numpy as np

from ledgerlens.llm.substring_dedup import digest, remove_repeats, window_minima
from tests.llm.samples import frame, passages


def brute_force(texts: list, window: int) -> dict:
    first = {}
    words = [(t or "").encode().split() for t in texts]
    for i, w in enumerate(words):
        for a in range(len(w) - window + 1):
            first.setdefault(tuple(w[a:a + window]), i)
    out = {}
    for i, w in enumerate(words):
        gone = set()
        for a in range(len(w) - window + 1):
            if first[tuple(w[a:a + window])] < i:
                gone.update(range(a, a + window))
        kept = [x for j, x in enumerate(w) if j not in gone]
        out[i] = (len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest())
    return out


def test_equals_brute_force(spark):
    for seed in (3, 4):
        texts = passages(seed)
        got = {r[0]: tuple(r[1:]) for r in digest(remove_repeats(frame(spark, texts))).collect()}
        assert got == brute_force(texts, 50)
        assert sum(r[1] for r in got.values()) > 500


def test_repeated_rows_null_ids_and_empty_tables(spark):
    text = " ".join(map(str, range(80)))
    rows = remove_repeats(frame(spark, [text, text, text, text], ids=[5, 5, None, 9])).collect()
    assert sorted((str(r["doc_id"]), r["n_removed"]) for r in rows) == [("5", 0), ("5", 0), ("9", 80), ("None", 0)]
    assert remove_repeats(frame(spark, [text]).limit(0)).count() == 0


def test_window_minima():
    values = np.random.default_rng(1).integers(0, 99, 200)
    for width in (1, 2, 7, 43):
        want = [values[i:i + width].min() for i in range(200 - width + 1)]
        assert window_minima(values, width).tolist() == want
