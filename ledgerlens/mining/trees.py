"""Shallow Gini decision trees grown from histograms aggregated on Spark.

Every feature is cut at candidate thresholds: approximate quantiles of all
rows, and the edges and quartiles of every anomaly cluster, so that a cluster
of few rows can be told apart too (``x <= t`` goes left).  One aggregation pass
counts rows and weighted classes per (cluster, node, fold, class, feature,
bin); the best split of every node is then found from cumulative sums on the
Spark driver, which only ever sees these histograms.  Depth-2 trees need a
second pass with rows routed by their cluster's root splits.  Because fold
is a grouping key, cross-validation over the depth / minimum-split /
minimum-leaf grid needs no extra passes: a fold's training histogram is the
total minus that fold, and its held-out predictions are read from the same
counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from ledgerlens.mining.matrix import RATIO_SHIFT
from ledgerlens.session import ship_package

GRID_DEPTH = (1, 2)
GRID_MIN_LEAF = (100, 500, 1000)
GRID_MIN_SPLIT = (100, 500, 1000)
FOLDS = 5
THRESHOLD_BINS = 64
CLUSTER_QUANTILES = (0.0, 0.25, 0.5, 0.75, 1.0)
# Sums of fractional weights can miss a whole number by this much.
_ROUNDING = 1e-6


@dataclass
class Node:
    n: int
    w: tuple[float, float]
    feature: int | None = None
    threshold: float | None = None
    bin: int | None = None
    left: "Node | None" = None
    right: "Node | None" = None

    @property
    def prediction(self) -> int:
        """1 (anomaly) when its weight is at least the normal weight."""
        return 1 if self.w[1] >= self.w[0] else 0


def candidate_thresholds(df: DataFrame, columns: list[str], bins: int = THRESHOLD_BINS) -> list[np.ndarray]:
    """Sorted candidates per feature; a cluster's values can fall on either side of a cut."""
    probs = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(c, probs, 10000).alias(c) for c in columns]).first()
    clusters = df.where("label = 1").groupBy("cluster").agg(
        *[F.percentile_approx(c, list(CLUSTER_QUANTILES), 10000).alias(c) for c in columns]).collect()
    out = []
    for c in columns:
        edges = np.array([v for r in clusters for v in (r[c] or [])], dtype=float)
        out.append(np.unique(np.concatenate([np.asarray(row[c] or [], dtype=float), edges,
                                             np.nextafter(edges, -np.inf)])))
    return out


def side_node(feature: int, b: int, side: int) -> int:
    """Number of the node that holds one side (0 left, 1 right) of a root split."""
    return feature * 100000 + b * 2 + side + 1


def histograms(rows: DataFrame, columns: list[str], thresholds: list[np.ndarray],
               splits: dict[int, set] | None = None) -> dict:
    """{(cluster, node): (n[fold, feature, bin, class], w[...])} from one pass over the rows.

    ``rows`` carries cluster, fold, label (0/1), weight and the features.  All
    rows of a cluster are node 0; with ``splits``, {cluster: {(feature, bin)}},
    they are counted on both sides of each of its splits instead, as the nodes
    of ``side_node``.  Tasks bin a batch of rows once and count all nodes from it.
    """
    ship_package(rows.sparkSession)
    p, nbins = len(columns), max((len(t) for t in thresholds), default=0) + 1
    size = FOLDS * 2 * p * nbins

    def count(batches):
        sums: dict[tuple, np.ndarray] = {}

        def add(cluster, first, cells, weight, nodes):
            n = np.bincount(cells.ravel(), minlength=nodes * size)
            same = weight.min() == weight.max()
            w = n * weight[0] if same else np.bincount(cells.ravel(), np.repeat(weight, p), nodes * size)
            for i in range(nodes):
                part = np.stack([n[i * size:(i + 1) * size], w[i * size:(i + 1) * size]])
                key = cluster, first + i
                sums[key] = sums[key] + part if key in sums else part

        for pdf in batches:
            bins = np.column_stack([np.searchsorted(t, pdf[c].to_numpy(dtype=float)) for c, t in zip(columns, thresholds)])
            group = pdf["fold"].to_numpy(dtype=np.int64) * 2 + pdf["label"].to_numpy(dtype=np.int64)
            cells = (group[:, None] * p + np.arange(p)) * nbins + bins
            clusters, weight = pdf["cluster"].to_numpy(), pdf["weight"].to_numpy(dtype=float)
            for cluster in np.unique(clusters).tolist():
                own = clusters == cluster
                if splits is None:
                    add(cluster, 0, cells[own], weight[own], 1)
                for f, b in splits.get(cluster, ()) if splits else ():
                    right = bins[own, f] > b
                    add(cluster, side_node(f, b, 0), cells[own] + size * right[:, None], weight[own], 2)
        for (cluster, node), (n, w) in sums.items():
            cell = np.flatnonzero(n)
            yield pd.DataFrame({"cluster": cluster, "node": node, "cell": cell, "n": n[cell].astype(np.int64), "w": w[cell]})

    # A missing value lies below every threshold.
    values = [F.coalesce(F.col(c).cast("double"), F.lit(float("-inf"))).alias(c) for c in columns]
    agg = (rows.select("cluster", "fold", "label", "weight", *values)
               .mapInPandas(count, "cluster int, node int, cell int, n long, w double")
               .groupBy("cluster", "node", "cell").agg(F.sum("n").alias("n"), F.sum("w").alias("w"))).toPandas()
    out = {}
    for (cl, nd), g in agg.groupby(["cluster", "node"]):
        n, w = np.zeros(size), np.zeros(size)
        n[g["cell"]], w[g["cell"]] = g["n"], g["w"]
        out[(int(cl), int(nd))] = tuple(np.ascontiguousarray(np.moveaxis(x.reshape(FOLDS, 2, p, nbins), 1, 3)) for x in (n, w))
    return out


def _gini_mass(w: np.ndarray) -> np.ndarray:
    """Weighted Gini impurity times total weight, over the last (class) axis."""
    tot = w.sum(axis=-1)
    safe = np.where(tot == 0, 1.0, tot)
    g = 1.0 - ((w / safe[..., None]) ** 2).sum(axis=-1)
    return g * tot


def best_split(n: np.ndarray, w: np.ndarray, thresholds: list[np.ndarray], min_leaf: int,
               min_split: int) -> tuple[int, int] | None:
    """(feature, bin) of the best Gini split of a node with counts n[f, b, c], or None.

    A node is split only if it has at least ``min_split`` rows, both classes,
    and a split leaving ``min_leaf`` rows on each side.  Rows count by their
    balanced weight ``w``, as if anomalies were repeated to match normal rows.
    """
    total_n = n[0].sum()
    total_w = w[0].sum(axis=0)
    if total_n < 2 or total_w.sum() < min_split - _ROUNDING or (total_w > 0).sum() < 2:
        return None
    left_n = np.cumsum(n.sum(axis=-1), axis=1)
    left_w = np.cumsum(w, axis=1)
    right_n = total_n - left_n
    right_w = total_w[None, None, :] - left_w
    gain = _gini_mass(total_w) - _gini_mass(left_w) - _gini_mass(right_w)
    least = min_leaf - _ROUNDING
    valid = (left_n >= 1) & (right_n >= 1) & (left_w.sum(axis=-1) >= least) & (right_w.sum(axis=-1) >= least)
    for f, t in enumerate(thresholds):
        valid[f, len(t):] = False
    if not valid.any():
        return None
    gain = np.where(valid, gain, -np.inf)
    f, b = np.unravel_index(int(np.argmax(gain)), gain.shape)
    return int(f), int(b)


def _node(n: np.ndarray, w: np.ndarray) -> Node:
    """A node from class counts n[c], w[c]."""
    return Node(int(n.sum()), (float(w[0]), float(w[1])))


def _sides(n: np.ndarray, w: np.ndarray, f: int, b: int):
    """Class counts [c] left and right of split (f, b) for arrays n[f, b, c]."""
    ln, lw = n[f, : b + 1].sum(axis=0), w[f, : b + 1].sum(axis=0)
    return (ln, lw), (n[f].sum(axis=0) - ln, w[f].sum(axis=0) - lw)


def _train(h, fold: int | None):
    mask = np.ones(FOLDS, dtype=bool)
    if fold is not None:
        mask[fold] = False
    n, w = h
    return n[mask].sum(axis=0), w[mask].sum(axis=0)


def _split(node: Node, f: int, b: int, thresholds):
    node.feature, node.bin, node.threshold = f, b, float(thresholds[f][b])


def root_split(root_hist, thresholds, min_leaf: int, min_split: int, fold: int | None):
    n, w = _train(root_hist, fold)
    return best_split(n, w, thresholds, min_leaf, min_split)


def grow(root_hist, child_hists: dict, thresholds, depth: int, min_leaf: int, min_split: int,
         fold: int | None = None) -> Node:
    """One tree from histograms, trained on every fold but ``fold``.

    ``child_hists`` maps (feature, bin, side) of a root split to the
    histogram of the rows on that side; it is needed only for depth 2.
    """
    n, w = _train(root_hist, fold)
    root = _node(n[0].sum(axis=0), w[0].sum(axis=0))
    if depth < 1:
        return root
    split = best_split(n, w, thresholds, min_leaf, min_split)
    if split is None:
        return root
    f, b = split
    _split(root, f, b, thresholds)
    left, right = _sides(n, w, f, b)
    root.left, root.right = _node(*left), _node(*right)
    if depth >= 2:
        for side, child in ((0, root.left), (1, root.right)):
            key = (f, b, side)
            if key not in child_hists:
                continue
            cn, cw = _train(child_hists[key], fold)
            s2 = best_split(cn, cw, thresholds, min_leaf, min_split)
            if s2 is None:
                continue
            _split(child, s2[0], s2[1], thresholds)
            cl, cr = _sides(cn, cw, *s2)
            child.left, child.right = _node(*cl), _node(*cr)
    return root


def held_out_counts(tree: Node, root_hist, child_hists: dict, fold: int) -> np.ndarray:
    """Confusion counts [[tn, fp], [fn, tp]] of the held-out fold (anomaly = 1)."""
    conf = np.zeros((2, 2))

    n_all, _ = root_hist
    nf = n_all[fold]
    if tree.feature is None:
        counts = nf[0].sum(axis=0)
        conf[:, tree.prediction] += counts
        return conf
    f, b = tree.feature, tree.bin
    for side, child in ((0, tree.left), (1, tree.right)):
        side_counts = nf[f, : b + 1].sum(axis=0) if side == 0 else nf[f].sum(axis=0) - nf[f, : b + 1].sum(axis=0)
        if child.feature is None:
            conf[:, child.prediction] += side_counts
            continue
        cn = child_hists[(f, b, side)][0][fold]
        f2, b2 = child.feature, child.bin
        lc = cn[f2, : b2 + 1].sum(axis=0)
        rc = cn[f2].sum(axis=0) - lc
        conf[:, child.left.prediction] += lc
        conf[:, child.right.prediction] += rc
    return conf


def f1_anomaly(conf: np.ndarray) -> float:
    tp, fp, fn = conf[1, 1], conf[0, 1], conf[1, 0]
    den = 2 * tp + fp + fn
    return float(2 * tp / den) if den > 0 else 0.0


def grid() -> list[tuple[int, int, int]]:
    """(depth, min_leaf, min_split) in search order: by depth, then split, then leaf."""
    return [(depth, leaf, split) for depth, split, leaf in product(GRID_DEPTH, GRID_MIN_SPLIT, GRID_MIN_LEAF)]


def predict_expr(node: Node, columns: list[str]) -> Column:
    """1 where the tree predicts an anomaly, as one nested CASE expression."""
    if node.feature is None:
        return F.lit(node.prediction)
    return (F.when(F.col(columns[node.feature]) <= F.lit(node.threshold), predict_expr(node.left, columns))
             .otherwise(predict_expr(node.right, columns)))


def rule_paths(node: Node, columns: list[str], digits: int = 3) -> list[tuple[list, int]]:
    """Root-to-leaf paths ending in an anomaly leaf (ties count as anomaly), with leaf size.

    Thresholds are in the feature table's units: the shift that the model
    matrix adds to in/out ratios is taken off again.
    """
    out = []

    def walk(nd: Node, conds: list):
        if nd.feature is None:
            if nd.prediction == 1 and conds:
                out.append((conds, nd.n))
            return
        shift = RATIO_SHIFT if columns[nd.feature].startswith("inout") else 0.0
        thr = round(nd.threshold - shift, digits)
        walk(nd.left, conds + [(columns[nd.feature], "<=", thr)])
        walk(nd.right, conds + [(columns[nd.feature], ">", thr)])

    walk(node, [])
    return out


def refine_midpoints(fitting: DataFrame, fitted: dict, columns: list[str]) -> None:
    """Move each split threshold to the midpoint between the largest value that goes
    left and the smallest that goes right, among the node's rows (one aggregation)."""
    nodes = []

    def walk(c, nd: Node, reach: Column):
        if nd.feature is None:
            return
        nodes.append((c, nd, reach))
        x = F.col(columns[nd.feature])
        walk(c, nd.left, reach & (x <= F.lit(nd.threshold)))
        walk(c, nd.right, reach & (x > F.lit(nd.threshold)))

    shared = -1  # cluster id of the normal rows every cluster trains on
    for c, tree in fitted.items():
        walk(c, tree, (F.col("cluster") == F.lit(c)) | (F.col("cluster") == F.lit(shared)))
    if not nodes:
        return
    aggs = []
    for i, (c, nd, reach) in enumerate(nodes):
        x = F.col(columns[nd.feature])
        aggs.append(F.max(F.when(reach & (x <= F.lit(nd.threshold)), x)).alias(f"lo{i}"))
        aggs.append(F.min(F.when(reach & (x > F.lit(nd.threshold)), x)).alias(f"hi{i}"))
    row = fitting.agg(*aggs).first()
    for i, (c, nd, reach) in enumerate(nodes):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        if lo is not None and hi is not None:
            nd.threshold = (float(lo) + float(hi)) / 2.0
