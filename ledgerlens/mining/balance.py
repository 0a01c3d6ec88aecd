"""Training sets per anomaly cluster: hold-out, folds, class balancing.

Rows keep a ``label`` (1 anomaly, 0 normal) and a ``cluster``.  Normal rows
belong to every cluster's training set; they are stored once, under the
shared cluster id ``SHARED``, and every per-cluster computation adds them
(histogram counts, evaluation, balancing quotas) instead of copying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerlens.mining.matrix import split_column

FOLD_BUCKETS = 1024
SHARED = -1
# Synthetic rows that one anomaly makes at a stretch, and that a task makes in all.
COPIES_PER_RUN = 1000
COPIES_PER_TASK = 250_000


def training_sets(scored: DataFrame) -> DataFrame:
    """Anomalies (label 1) under their cluster, normal rows (label 0) once under ``SHARED``."""
    anomalies = (scored.where(F.col("outlier_status") == -1)
                       .withColumn("cluster", F.col("label").cast("int")).withColumn("y", F.lit(1)))
    normal = (scored.where(F.col("outlier_status") != -1)
                    .withColumn("cluster", F.lit(SHARED)).withColumn("y", F.lit(0)))
    return anomalies.unionByName(normal).drop("label").withColumnRenamed("y", "label")


def expand_shared(train: DataFrame, clusters: list[int]) -> DataFrame:
    """The explicit per-cluster view: shared normal rows repeated under every cluster."""
    ids = F.array(*[F.lit(int(c)) for c in clusters])
    own = train.where(F.col("cluster") != SHARED)
    return own.unionByName(train.where(F.col("cluster") == SHARED).withColumn("cluster", F.explode(ids)))


def class_counts(train: DataFrame) -> dict[int, tuple[int, int]]:
    """{cluster: (anomalies, normal rows)} where normal rows include the shared ones."""
    from ledgerlens.plans.common import collect_config
    rows = collect_config(train.groupBy("cluster").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("m"), F.count(F.when(F.col("label") == 0, 1)).alias("n")),
        "clusters")
    shared = sum(r["n"] for r in rows if r["cluster"] == SHARED)
    return {r["cluster"]: (r["m"], r["n"] + shared) for r in rows if r["cluster"] != SHARED}


def holdout(df: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Add ``part``: 'train' or 'test' from a seeded hash of id (unstratified)."""
    return df.withColumn("part", split_column(seed, test_share))


def stratified_folds(df: DataFrame, by: list[str], k: int = 5, seed: int = 42, out: str = "fold") -> DataFrame:
    """Add ``out`` (0..k-1): rows of every ``by`` group are dealt round-robin in hash order.

    The hash order is made global without one task per group: rows are
    spread over hash buckets, ranked inside each (group, bucket) and offset
    by the sizes of the group's earlier buckets from a small summary.
    """
    h = F.xxhash64(F.col("id"), F.lit(seed), F.lit(11))
    tagged = df.withColumn("_h", h).withColumn("_bk", F.pmod(F.col("_h"), F.lit(FOLD_BUCKETS)))
    within = Window.partitionBy(*by, "_bk").orderBy("_h", "id")
    ranked = tagged.withColumn("_rn", F.row_number().over(within))
    sizes = tagged.groupBy(*by, "_bk").agg(F.count(F.lit(1)).alias("_sz"))
    before = Window.partitionBy(*by).orderBy("_bk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_sz").over(before), F.lit(0))).drop("_sz")
    return (ranked.join(offsets, [*by, "_bk"], "left")
                  .withColumn(out, F.pmod(F.col("_off") + F.col("_rn") - 1, F.lit(k)).cast("int"))
                  .drop("_h", "_bk", "_rn", "_off"))


def balance_weights(train: DataFrame, counts: dict | None = None) -> DataFrame:
    """Add ``weight``: anomalies of a cluster weigh (normal rows / anomalies), normal rows 1,
    so the weighted classes of every cluster are equal in size.  ``counts``
    (default: those of ``train``) lets the training part set the weights of all rows."""
    counts = class_counts(train) if counts is None else counts
    if not counts:
        return train.withColumn("weight", F.lit(1.0))
    ratio = F.create_map(*[x for c, (m, n) in counts.items()
                           for x in (F.lit(int(c)), F.lit(float(n) / m if m else 1.0))])
    w = F.when(F.col("label") == 1, ratio[F.col("cluster")]).otherwise(F.lit(1.0))
    return train.withColumn("weight", F.coalesce(w, F.lit(1.0)))


def oversample(train: DataFrame) -> DataFrame:
    """Repeat each cluster's anomalies until they equal its normal rows in number.

    Row i of m anomalies is repeated N // m times, plus once more for the
    first N % m rows in hash order, so the total is exactly N.
    """
    sizes = class_counts(train)
    counts = train.sparkSession.createDataFrame([(int(c), int(m), int(n)) for c, (m, n) in sizes.items()],
                                                "cluster int, _m long, _n long")
    anomalies = stratified_folds(train.where(F.col("label") == 1), ["cluster"], k=1 << 30, out="_slot")
    anomalies = anomalies.join(counts, "cluster")
    reps = (F.floor(F.col("_n") / F.col("_m")) + F.when(F.col("_slot") < F.pmod(F.col("_n"), F.col("_m")), 1)
            .otherwise(0)).cast("int")
    repeated = (anomalies.withColumn("_rep", reps).where(F.col("_rep") > 0)
                         .withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("_rep") - 1)))
                         .drop("_rep", "_m", "_n", "_slot"))
    normal = train.where(F.col("label") == 0).withColumn("copy", F.lit(0))
    return normal.unionByName(repeated)


def smote_k(m: int) -> int:
    """Neighbours used for a cluster with m anomalies: 2 with 4-9 anomalies, else 5."""
    return 2 if m <= 9 else 5


def smote(train: DataFrame, columns: list[str], scale: dict | None = None, seed: int = 42) -> DataFrame:
    """Each cluster's training rows plus synthetic anomalies x + u (neighbour - x).

    Clusters with four or more anomalies get as many synthetic rows as they
    lack to match their normal rows; neighbours are the exact nearest
    anomalies of the same cluster (distances on scaled features).  Row i of
    m anomalies makes (N - m) // m synthetic rows, one more for the first
    (N - m) % m rows in hash order; its neighbour and step u come from
    hashes of (id, copy, seed).
    """
    from ledgerlens.mining.neighbours import nearest_neighbours

    rows = train.select("cluster", "id", "label", *columns)
    counts = class_counts(rows)
    eligible = {c: smote_k(m) for c, (m, n) in counts.items() if m >= 4 and n > m}
    out = rows.withColumn("synthetic", F.lit(False)).withColumn("copy", F.lit(0))
    if not eligible:
        return out
    anomalies = rows.where((F.col("label") == 1) & F.col("cluster").isin(list(eligible)))
    parts = []
    for k in sorted(set(eligible.values())):
        group = anomalies.where(F.col("cluster").isin([c for c, kk in eligible.items() if kk == k]))
        nb = nearest_neighbours(group, "cluster", columns, k, scale, seed=seed)
        parts.append(nb.withColumn("k", F.lit(k)).checkpoint(eager=True))
    nb = parts[0]
    for p in parts[1:]:
        nb = nb.unionByName(p)
    # Neighbour list positions 0..k-1 per distinct vector, nearest first.
    pos = Window.partitionBy("grp", "vid").orderBy("dist", "nbr", "_t")
    slots = (nb.withColumn("_t", F.explode(F.sequence(F.lit(1), F.col("take"))))
               .withColumn("pos", F.row_number().over(pos) - 1)
               .select(F.col("grp").alias("cluster"), "vid", "nbr", "pos", "k"))
    # The neighbours travel with their anomaly, so synthetic rows are made where they are written, without a join.
    nbr_values = anomalies.select("cluster", F.col("id").alias("nbr"), F.struct(*columns).alias("_values"))
    near = slots.join(nbr_values, ["cluster", "nbr"]).groupBy("cluster", "vid").agg(
        F.array_sort(F.collect_list(F.struct("pos", "_values"))).alias("_near"))
    # Every anomaly row's vector id: the lowest id among identical rows of its cluster.
    firsts = anomalies.groupBy("cluster", *columns).agg(F.min("id").alias("vid"))
    with_vid = anomalies.join(firsts, ["cluster", *columns])
    need = {c: counts[c][1] - counts[c][0] for c in eligible}
    quota = train.sparkSession.createDataFrame([(int(c), int(counts[c][0]), int(need[c])) for c in eligible],
                                               "cluster int, _m long, _need long")
    ranked = stratified_folds(with_vid, ["cluster"], k=1 << 30, seed=seed, out="_slot").join(quota, "cluster")
    ranked = ranked.join(near, ["cluster", "vid"], "left")
    reps = (F.floor(F.col("_need") / F.col("_m"))
            + F.when(F.col("_slot") < F.pmod(F.col("_need"), F.col("_m")), 1).otherwise(0))
    # An anomaly of a small cluster can need a large part of all synthetic rows, so its copies are dealt in runs.
    runs = (ranked.withColumn("_rep", reps.cast("int")).where(F.col("_rep") > 0)
                  .withColumn("_from", F.explode(F.sequence(F.lit(1), F.col("_rep"), F.lit(COPIES_PER_RUN))))
                  .repartition(1 + sum(need.values()) // COPIES_PER_TASK, "id", "_from"))
    copies = runs.withColumn("copy", F.explode(F.sequence(
        F.col("_from"), F.least(F.col("_from") + F.lit(COPIES_PER_RUN - 1), F.col("_rep")))))
    k_of = F.create_map(*[x for c, k in eligible.items() for x in (F.lit(int(c)), F.lit(k))])
    chosen = F.pmod(F.xxhash64("id", "copy", F.lit(seed)), k_of[F.col("cluster")]).cast("int")
    copies = copies.withColumn("_to", F.get("_near", chosen)["_values"])
    u = F.pmod(F.xxhash64("id", "copy", F.lit(seed), F.lit(1)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    synth = copies.select(
        "cluster", "id", F.lit(1).alias("label"),
        *[(F.col(c) + u * (F.coalesce(F.col("_to")[c], F.col(c)) - F.col(c))).alias(c) for c in columns],
        F.lit(True).alias("synthetic"), "copy")
    return out.unionByName(synth)
