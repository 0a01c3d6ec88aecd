import json
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import encoder, pack_sequences
from ledgerlens.llm.patterns import best_pattern, solve_patterns
from tests.llm.samples import frame, passages, prose


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_words_encode_as_in_the_whole_text(model):
    with open(model, encoding="utf-8") as f:
        encode = encoder(f.read()).encode
    reference = Tokenizer.from_file(model)
    # Made-up texts around the places where words are separated.
    texts = ["", " ", "  ", "a  b", "a\n b", "a\n  b \t c  ", "x  y", "x　 　y z", "x\x1c y", "it's  1 2'll",
             "a <|endoftext|> b<|endoftext|>", " 你好 \U0001F600️ é", "\r\n \r\n", *[t or "" for t in passages()]]
    for text in texts:
        assert encode(text) == np.array(reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes(), text


def test_other_tokenizers_are_refused(model):
    with open(model, encoding="utf-8") as f:
        spec = json.load(f)
    spec["pre_tokenizer"] = {"type": "Whitespace"}
    with pytest.raises(ValueError):
        encoder(json.dumps(spec))


def test_pieces_hold_every_id_once_and_fill_their_sequences(spark, model):
    import random
    rng = random.Random(5)
    texts = passages() + [prose(rng, rng.randrange(1, 900)) for _ in range(150)] + [prose(rng, 200)] * 80 + ["w1 " * 30_000]
    ids = [*range(len(texts) - 2), None, 7]
    docs = frame(spark, texts, ids=ids)
    pieces = pack_sequences(docs, model, capacity=256).toPandas()
    reference = Tokenizer.from_file(model)

    want = sorted((np.array(reference.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
                  for i, t in zip(ids, texts) if i not in (None, 7))
    got = []
    for doc_id, parts in pieces[pieces.doc_id.notna() & (pieces.doc_id != 7)].groupby("doc_id"):
        parts = parts.sort_values("start")
        assert parts.start.tolist() == [0, *np.cumsum(parts.length)[:-1]]
        assert set(parts.doc_tokens) == {parts.length.sum()}
        got.append(b"".join(parts.ids))
    assert sorted(got) == want
    assert (pieces.ids.map(len) == 4 * pieces.length).all()

    pieces = pieces.sort_values(["sequence_id", "offset"])
    assert (pieces.groupby("sequence_id").length.cumsum() - pieces.length == pieces.offset).all()
    fill = pieces.groupby("sequence_id").length.sum()
    assert fill.max() <= 256
    assert ((fill >= 252) | (fill & (fill - 1) == 0)).all()
    assert len(fill) <= fill.sum() / 252 + 9


def test_no_documents_no_pieces(spark, model):
    assert pack_sequences(frame(spark, []), model).count() == 0


def test_best_pattern_is_the_best(spark):
    rng = np.random.default_rng(2)
    for _ in range(20):
        values = np.where(rng.random(13) < 0.5, rng.random(13), -np.inf)
        best = np.zeros(13)
        for room in range(1, 13):
            best[room] = max([best[room - 1]] + [best[room - s] + values[s] for s in range(1, room + 1)])
        worth, pattern = best_pattern(values)
        assert worth == pytest.approx(best[12])
        assert sum(s * n for s, n in pattern.items()) <= 12
        assert sum(values[s] * n for s, n in pattern.items()) == pytest.approx(worth)


def test_patterns_use_up_lengths_that_fit_together():
    patterns, loose = solve_patterns({60: 500, 40: 500, 30: 300, 10: 300}, 100)
    assert sum(s * n for s, n in loose.items()) <= 400
    for size, n in {60: 500, 40: 500, 30: 300, 10: 300}.items():
        assert sum(p.get(size, 0) * c for p, c in patterns) + loose.get(size, 0) == n


def test_a_length_that_fits_nothing_stays_loose():
    assert solve_patterns({70: 1000}, 100) == ([], {70: 1000})
