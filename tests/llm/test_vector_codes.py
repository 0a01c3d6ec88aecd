import numpy as np

from ledgerlens.llm.vector_codes import assign, build_tree, compress_vectors, whole_numbers

SCHEMA = "vec_id long, embedding array<float>, label int, points int"


def test_trees_find_the_nearest_entry():
    rng = np.random.default_rng(4)
    for n, k, spread in ((1, 1, 9), (7, 5, 2), (900, 16, 3), (3000, 13, 4000)):
        points = rng.integers(-spread, spread, (n, 4))
        entries = points[:k].copy()
        entries[-1] = entries[0]  # ties go to the lower index
        codes, counts, totals, compared = assign(points, build_tree(points, 4), entries)
        nearest = ((points[:, None] - entries) ** 2).sum(2).argmin(1)
        assert (codes == nearest).all()
        assert (counts == np.bincount(nearest, minlength=k)).all()
        assert all((totals[i] == points[nearest == i].sum(0)).all() for i in range(k))
    clusters = np.repeat(rng.integers(-4000, 4000, (16, 4)), 500, 0) + rng.integers(-9, 9, (8000, 4))
    assert assign(clusters, build_tree(clusters, 8), clusters[::500])[3] < 0.05 * 16 * 8000


def by_hand(vectors: np.ndarray, parts: int, entries: int, rounds: int):
    x = whole_numbers(vectors).reshape(len(vectors), parts, -1)
    books = x[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        distance = np.stack([((x[:, p, None] - books[p]) ** 2).sum(2) for p in range(parts)], 1)
        codes = distance.argmin(2)
        if turn == rounds:
            return codes, distance.min(2).sum(1), books
        for p, e in np.ndindex(parts, entries):
            if (codes[:, p] == e).any():
                books[p, e] = x[codes[:, p] == e, p].sum(0) // (codes[:, p] == e).sum()


def test_codes_equal_plain_rounds(spark):
    rng = np.random.default_rng(6)
    vectors = np.round(rng.normal(0, 0.2, (300, 8)), 2).astype(np.float32)
    vectors[200:] = vectors[3]
    rows = [(i, v.tolist(), i % 3 or None, 1) for i, v in enumerate(vectors)]
    unusable = [None, [], [0.1] * 7, [0.1] * 12, [None] + [0.1] * 7, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [1e30] * 8]
    docs = spark.createDataFrame([(-1 - i if v != [0.1] * 12 else 999, v, 1, 1) for i, v in enumerate(unusable)] + rows, SCHEMA)
    found, books = compress_vectors(docs.repartition(5), parts=4, entries=6, rounds=4)
    got = {r["vec_id"]: (list(r["codes"]), r["error"], r["label"]) for r in found.collect()}
    codes, errors, want = by_hand(vectors, 4, 6, 4)
    assert (books == want).all()
    assert got == {i: (codes[i].tolist(), errors[i], i % 3 or None) for i in range(300)}


def test_few_or_no_vectors(spark):
    found, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert found.count() == 0 and books.size == 0
    twice = spark.createDataFrame([(None, [0.5] * 8, 1, 1), (2, [0.25] * 8, 1, 1), (2, [0.25] * 8, 1, 1)], SCHEMA)
    found, books = compress_vectors(twice)
    assert [r["error"] for r in found.collect()] == [0, 0, 0]
    assert books[0].tolist() == [[1024], [1024], [2048]]
