"""Compressing vectors to short codes: one codebook entry for each part of a vector (product quantisation).

The codebooks come from Lloyd's rounds on whole numbers, so results are exact
and the same on every cluster.  The vectors of a block form a tree for each
part, and so do the entries of its codebook.  Distance bounds between two nodes
rule out most pairs of them; a node that only one entry can be nearest to is
assigned as a whole, by sums kept with the node.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.llm.store import stored
from ledgerlens.session import ship_package

SCALE = 4096
# Components from this size on would overflow a squared distance in 64 bits.
MAX_COMPONENT = 65536.0
BLOCK_ROWS = 8192
LEAF_ROWS = 8


class Tree(NamedTuple):
    """Points in tree order; node ``i`` of level ``l`` is row ``2 ** l - 1 + i`` of the node arrays."""

    order: np.ndarray
    low: np.ndarray
    high: np.ndarray
    total: np.ndarray


def _edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a level begin in tree order; those of the next level halve them."""
    return (np.arange((1 << level) + 1) * n) >> level


def build_tree(points: np.ndarray, leaf: int) -> Tree:
    """Halve the points at the median of their widest side until a node has fewer than twice ``leaf``."""
    n = len(points)
    order, nodes = np.arange(n, dtype=np.int32), []
    for level in range((n // leaf or 1).bit_length()):
        edges = _edges(n, level)
        x = points[order]
        low, high = np.minimum.reduceat(x, edges[:-1]), np.maximum.reduceat(x, edges[:-1])
        nodes.append((low, high, np.add.reduceat(x, edges[:-1])))
        node = np.repeat(np.arange(1 << level), np.diff(edges))
        order = order[np.lexsort((x[np.arange(n), (high - low).argmax(1)[node]], node))]
    # The last sort only reorders points inside the leaves.
    return Tree(order, *map(np.concatenate, zip(*nodes)))


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places of the ranges, one after the other, and the range each belongs to."""
    owner = np.repeat(np.arange(len(begin)), end - begin)
    first = np.cumsum(end - begin) - (end - begin)
    return begin[owner] + np.arange(len(owner)) - first[owner], owner


def assign(points: np.ndarray, tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """The nearest entry of every point (ties: the lower index), and points and sums per entry.

    The last value counts the point-to-entry distances that were computed.
    """
    n, k = len(points), len(entries)
    codes, counts, totals = np.full(n, -1), np.zeros(k, np.int64), np.zeros_like(entries)
    other = build_tree(entries, 1)
    depth, other_depth = len(tree.low).bit_length() - 1, len(other.low).bit_length() - 1
    a, b = np.zeros(1, np.int64), np.zeros(1, np.int64)
    for step in range(max(depth, other_depth) + 1):
        level, other_level = min(step, depth), min(step, other_depth)
        if step and step <= depth:
            a, b = np.concatenate([2 * a, 2 * a + 1]), np.tile(b, 2)
        if step and step <= other_depth:
            a, b = np.tile(a, 2), np.concatenate([2 * b, 2 * b + 1])
        i, j = a + (1 << level) - 1, b + (1 << other_level) - 1
        apart = np.maximum(np.maximum(tree.low[i] - other.high[j], other.low[j] - tree.high[i]), 0)
        across = np.maximum(tree.high[i] - other.low[j], other.high[j] - tree.low[i])
        near, far = (apart * apart).sum(1), (across * across).sum(1)
        best = np.full(1 << level, np.iinfo(np.int64).max)
        np.minimum.at(best, a, far)
        open_ = near <= best[a]
        a, b = a[open_], b[open_]
        if other_level == other_depth:
            # Which of two entries is nearer, and by how much, is linear over a box: look at its worst corner.
            leader = np.zeros(1 << level, np.int64)
            rank = np.lexsort((-far[open_], a))
            leader[a[rank]] = b[rank]
            i, mine, theirs = a + (1 << level) - 1, b + (1 << other_depth) - 1, leader[a] + (1 << other_depth) - 1
            gap, edge = other.low[theirs] - other.low[mine], other.low[theirs] + other.low[mine]
            worst = (gap * (edge - 2 * np.where(gap > 0, tree.low[i], tree.high[i]))).sum(1)
            open_ = (worst >= 0) | (other.low[mine] != other.high[mine]).any(1) | (other.low[theirs] != other.high[theirs]).any(1)
            a, b = a[open_], b[open_]
            edges, other_edges = _edges(n, level), _edges(k, other_depth)
            alone = (np.bincount(a, minlength=1 << level)[a] == 1) & (np.diff(other_edges)[b] == 1)
            entry = other.order[other_edges[b[alone]]]
            at, owner = _ranges(edges[a[alone]], edges[a[alone] + 1])
            codes[tree.order[at]] = entry[owner]
            np.add.at(counts, entry, np.diff(edges)[a[alone]])
            np.add.at(totals, entry, tree.total[a[alone] + (1 << level) - 1])
            a, b = a[~alone], b[~alone]
    # Leaves that several entries may be nearest to: compare their points with those entries.
    edges, other_edges = _edges(n, depth), _edges(k, other_depth)
    slot, pair = _ranges(other_edges[b], other_edges[b + 1])
    a, entry = a[pair], other.order[slot]
    at, owner = _ranges(edges[a], edges[a + 1])
    point, entry = tree.order[at], entry[owner]
    gap = points[point] - entries[entry]
    distance = np.full((n, k), np.iinfo(np.int64).max)
    distance[point, entry] = (gap * gap).sum(1)
    rest = np.flatnonzero(codes < 0)
    codes[rest] = distance[rest].argmin(1)
    np.add.at(counts, codes[rest], 1)
    np.add.at(totals, codes[rest], points[rest])
    return codes, counts, totals, len(point)


def whole_numbers(values: np.ndarray) -> np.ndarray:
    return np.floor(values.astype(np.float64) * SCALE).astype(np.int64)


def usable(vector: Column, parts: int) -> Column:
    """Whether a vector has only finite components of a size that can be compared, in ``parts`` equal parts."""
    return (vector.isNotNull() & (F.size(vector) > 0) & (F.size(vector) % parts == 0)
            & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < MAX_COMPONENT)))


def _blocks(vectors: DataFrame, parts: int) -> DataFrame:
    """Vectors in blocks, with the trees of each block: one row per block."""
    ids, labels = (vectors.schema[c].dataType.simpleString() for c in ("vec_id", "label"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                rows = batch.slice(start, BLOCK_ROWS)
                n = rows.num_rows
                points = whole_numbers(rows.column("embedding").flatten().to_numpy(zero_copy_only=False)).reshape(n, parts, -1)
                trees = [build_tree(points[:, p], LEAF_ROWS) for p in range(parts)]
                held = {c: pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([rows.column(c)]))
                        for c in ("vec_id", "label")}
                # Points and their boxes fit 32 bits, sums of a node need not.
                packed = {"points": points.astype(np.int32)} | {
                    f: np.stack([getattr(t, f) for t in trees]).astype(np.int64 if f == "total" else np.int32)
                    for f in Tree._fields}
                yield pa.record_batch(held | {f: pa.array([x.tobytes()], pa.binary()) for f, x in packed.items()})

    return vectors.mapInArrow(build, f"vec_id array<{ids}>, label array<{labels}>, points binary, order binary, "
                                     "low binary, high binary, total binary")


def _unpack(batch: pa.RecordBatch, parts: int, width: int) -> Iterator[tuple[np.ndarray, list[Tree]]]:
    """Points (row, part, position) and trees of every block in the batch."""
    def read(name: str, row: int, kind: type) -> np.ndarray:
        return np.frombuffer(batch.column(name)[row].as_buffer(), kind).astype(np.int64)

    for row in range(batch.num_rows):
        points = read("points", row, np.int32).reshape(-1, parts, width)
        order = read("order", row, np.int32).reshape(parts, -1)
        nodes = [read(f, row, np.int64 if f == "total" else np.int32).reshape(parts, -1, width) for f in ("low", "high", "total")]
        yield points, [Tree(order[p], *(x[p] for x in nodes)) for p in range(parts)]


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16,
                     rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks they refer to (part, entry, position).

    ``vectors`` has vec_id, embedding and label.  The result has vec_id, label,
    ``codes`` (an entry index per part) and ``error`` (squared distance to the
    entries, in units of 1/4096).  A codebook starts as the vectors of smallest
    vec_id; unused entries stay as they are.

    Vectors that are NULL, hold a NULL, NaN, infinite or very large component
    (65,536 or more), or are not of the length of the first vector, are left
    out.  Rows that share a vec_id each count; a NULL vec_id comes last.
    Without vectors there are no codes and the codebooks are empty.
    """
    if entries > 256:
        raise ValueError("a code has one byte for each part")
    spark = vectors.sparkSession
    ship_package(spark)
    good = vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding"), parts))
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding")]
    first = good.orderBy(*order).limit(1).collect()
    size = len(first[0]["embedding"]) if first else parts
    good = good.where(F.size("embedding") == size)
    start = good.orderBy(*order).limit(entries).collect()
    width = size // parts
    books = whole_numbers(np.array([r["embedding"] for r in start], float)).reshape(-1, parts, width).transpose(1, 0, 2)
    blocks = stored(_blocks(good, parts), "vector-trees")

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for points, trees in _unpack(batch, parts, width):
                for p, tree in enumerate(trees):
                    _, n, total, _ = assign(points[:, p], tree, books[p])
                    counts[p] += n
                    totals[p] += total
        place = np.indices(books.shape).reshape(3, -1)
        yield pa.record_batch({"part": place[0], "entry": place[1], "position": place[2],
                               "n": np.repeat(counts.ravel(), width), "total": totals.ravel()})

    for _ in range(rounds if start else 0):
        parted = blocks.drop("vec_id", "label").mapInArrow(sums, "part long, entry long, position long, n long, total long")
        # As many rows as the codebooks have numbers.
        for r in parted.groupBy("part", "entry", "position").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            if r["n"]:
                books[r["part"], r["entry"], r["position"]] = r["total"] // r["n"]

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (points, trees) in enumerate(_unpack(batch, parts, width)):
                codes = np.stack([assign(points[:, p], t, books[p])[0] for p, t in enumerate(trees)], 1)
                gap = points - books[np.arange(parts), codes]
                flat = pa.array(codes.astype(np.uint8).tobytes()[i:i + parts] for i in range(0, codes.size, parts))
                yield pa.record_batch({"vec_id": batch.column("vec_id")[row].values, "label": batch.column("label")[row].values,
                                       "codes": flat, "error": (gap * gap).sum((1, 2))})

    kinds = ", ".join(f"{c} {vectors.schema[c].dataType.simpleString()}" for c in ("vec_id", "label"))
    return blocks.mapInArrow(code, f"{kinds}, codes binary, error long"), books
