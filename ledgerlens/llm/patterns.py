"""Cutting stock by column generation: which sets of lengths to put together, and how often.

The linear program has one row per length, so its size depends on the capacity
and not on the number of things to pack.
"""

from __future__ import annotations

import numpy as np

# A pattern (length: how many of it) and its number of copies.
Pattern = tuple[dict[int, int], int]


def best_pattern(values: np.ndarray) -> tuple[float, dict[int, int]]:
    """The pattern of greatest value that fits (unbounded knapsack); ``values[l]`` is that of length ``l``."""
    capacity = len(values) - 1
    best, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        totals = best[room - 1::-1] + values[1:room + 1]
        at = int(totals.argmax())
        if totals[at] > best[room - 1]:
            best[room], choice[room] = totals[at], at + 1
        else:
            best[room] = best[room - 1]
    pattern: dict[int, int] = {}
    room = capacity
    while room:
        if size := int(choice[room]):
            pattern[size] = pattern.get(size, 0) + 1
            room -= size
        else:
            room -= 1
    return float(best[capacity]), pattern


def _start(counts: np.ndarray, max_padding: int) -> list[tuple[int, dict[int, int]]]:
    """A first basis: the longest lengths that fit are put together until one of them runs out.

    Each pattern comes with that length; later patterns do not hold it.  Where more than
    ``max_padding`` stays free, the longest length stays loose (an empty pattern).
    """
    capacity, left, basis = len(counts) - 1, counts.astype(float), []
    open_ = [int(s) for s in np.flatnonzero(counts)]
    while open_:
        pattern, room = {}, capacity
        for size in reversed(open_):
            if size <= room:
                pattern[size] = room // size
                room -= size * pattern[size]
        if room > max_padding:
            basis.append((open_.pop(), {}))
            continue
        out = min(pattern, key=lambda s: left[s] / pattern[s])
        times = left[out] / pattern[out]
        for size, n in pattern.items():
            left[size] = max(0.0, left[size] - times * n)
        basis.append((out, pattern))
        open_.remove(out)
    return basis


def _invert(start: list[tuple[int, dict[int, int]]], row: dict[int, int]) -> np.ndarray:
    """Inverse of the first basis, which is triangular: each pattern's copies follow from those before it."""
    inverse, holders = np.zeros((len(start), len(start))), {size: [] for size in row}
    for at, (size, pattern) in enumerate(start):
        inverse[at, row[size]] = 1
        for earlier, n in holders[size]:
            inverse[at] -= n * inverse[earlier]
        inverse[at] /= pattern.get(size, 1)
        for held, n in pattern.items():
            holders[held].append((at, n))
    return inverse


def _times(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Matrix times vector, or vector times matrix, in one thread: the sums must not depend on the machine."""
    return np.einsum("ij,j->i" if a.ndim == 2 else "i,ij->j", a, b)


def cover(counts: np.ndarray, max_padding: int, cut_cost: float, gap: float,
          max_pivots: int) -> list[tuple[dict[int, int], float]]:
    """Patterns and fractional copies for the ``counts[l]`` things of each length, at least cost.

    A sequence costs 1; a thing that stays loose costs its share of one and ``cut_cost`` more.
    The simplex method prices patterns by the knapsack.  It stops once the cost is within ``gap`` (a
    share) of a proven lower bound, or after ``max_pivots``: the result is then valid, if not the best.
    """
    capacity, sizes = len(counts) - 1, np.flatnonzero(counts)
    row, demand = {int(s): i for i, s in enumerate(sizes)}, counts[sizes].astype(float)
    loose_cost = sizes * (1 + cut_cost) / capacity
    start = _start(counts, max_padding)
    inverse, basis = _invert(start, row), [pattern for _, pattern in start]
    costs = np.array([1.0 if pattern else loose_cost[row[size]] for size, pattern in start])
    copies, low = np.maximum(_times(inverse, demand), 0), float((sizes * demand).sum()) / capacity
    for _ in range(max_pivots):
        prices = _times(costs, inverse)
        over = prices / loose_cost
        values = np.full(capacity + 1, -np.inf)
        values[sizes] = prices
        worth, pattern = best_pattern(values)
        low = max(low, (prices * demand).sum() / max(worth, over.max(), 1.0))
        if (costs * copies).sum() <= low * (1 + gap) + 1:
            break
        column, cost = np.zeros(len(sizes)), 1.0
        if over.max() > worth:  # a length that had better stay loose
            pattern, at = {}, int(over.argmax())
            column[at], cost = 1, loose_cost[at]
        for size, n in pattern.items():
            column[row[size]] = n
        step = _times(inverse, column)
        ratio = np.full(len(step), np.inf)
        np.divide(copies, step, out=ratio, where=step > 1e-9)
        out = int(ratio.argmin())
        times = ratio[out]
        copies = np.maximum(copies - times * step, 0)
        copies[out], costs[out], basis[out] = times, cost, pattern
        inverse[out] /= step[out]
        step[out] = 0
        inverse -= np.outer(step, inverse[out])
    return [(p, x) for p, x in zip(basis, copies) if p]


def solve_patterns(histogram: dict[int, int], capacity: int, max_padding: int = 4, cut_cost: float = 0.05,
                   gap: float = 0.002, max_pivots: int = 200) -> tuple[list[Pattern], dict[int, int]]:
    """Patterns with whole copies that each leave at most ``max_padding`` free, and what they do not hold.

    Copies are rounded down; what that leaves is solved again while it fills a good part of it.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for size, n in histogram.items():
        counts[size] = n
    patterns: list[Pattern] = []
    if counts[capacity]:
        patterns.append(({capacity: 1}, int(counts[capacity])))
        counts[capacity] = 0
    lengths = np.arange(capacity + 1)
    while counts.any():
        before = (lengths * counts).sum()
        for pattern, copies in cover(counts, max_padding, cut_cost, gap, max_pivots):
            copies = min(int(copies + 1e-6), *(int(counts[s]) // n for s, n in pattern.items()))
            if copies and capacity - sum(s * n for s, n in pattern.items()) <= max_padding:
                patterns.append((pattern, copies))
                for size, n in pattern.items():
                    counts[size] -= n * copies
        if (lengths * counts).sum() > 0.8 * before:
            break
    return patterns, {int(s): int(counts[s]) for s in np.flatnonzero(counts)}
