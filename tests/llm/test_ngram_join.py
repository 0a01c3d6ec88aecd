import random

from ledgerlens.llm.ngram_join import compare, join_similar, settle
from tests.llm.samples import frame, passages, prose


def brute_force(texts: list, n: int, percent: int) -> dict:
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    head = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and sets[j] and head[i] != head[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                    head[i] = head[j] = min(head[i], head[j])
                    changed = True
    return {i: (len(s), head[i]) for i, s in enumerate(sets)}


def edited(rng: random.Random, text: str, edits: int) -> str:
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(9999)}"
    return " ".join(words)


def test_equals_brute_force(spark):
    for seed in (1, 2, 3):
        rng = random.Random(seed)
        texts = passages(seed)
        for _ in range(6):
            # Chains: every copy is edited from one of the copies before it.
            chain = [prose(rng, rng.choice([6, 30, 120]))]
            for _ in range(rng.randrange(2, 14)):
                chain.append(edited(rng, rng.choice(chain[-3:]), rng.randrange(0, 4)))
            texts += chain
        rng.shuffle(texts)
        got = {r[0]: (r[1], r[2]) for r in join_similar(frame(spark, texts), n=4, percent=85).collect()}
        assert got == brute_force(texts, 4, 85)


def test_case_repeated_rows_and_empty_tables(spark):
    texts = ["The cat sat on the mat", "the CAT sat on the mat", "a", "A", None, ""]
    docs = frame(spark, texts, ids=[4, 3, 8, 7, 6, 6])
    rows = sorted(tuple(r) for r in join_similar(docs).collect())
    assert rows == [(3, 2, 3), (4, 2, 3), (6, 0, 6), (6, 0, 6), (7, 1, 7), (8, 1, 7)]
    assert join_similar(docs.limit(0)).count() == 0


def test_pairs_in_doubt_are_counted_on_whole_hashes(spark):
    low = -(1 << 31)
    # Hashes whose halves are extreme, and two that share only their upper half.
    sets = spark.createDataFrame([(1, [low, -1, 7, 0], [low, -1, 5, 0]), (2, [low, -1, 7, 0], [low, -1, 6, 0])],
                                 "set long, high array<int>, low array<int>")
    pairs = spark.createDataFrame([(2, 1)], "a long, b long")
    rough = compare(pairs, sets)
    assert rough.first()["shared"] == 4
    exact = settle(rough, sets, 85).first()
    assert (exact["shared"], exact["doubt"]) == (3, 0)
