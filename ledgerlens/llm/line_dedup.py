"""Dropping lines that recur across documents, variable fields aside.

Lines are parsed by a log-template tree of fixed depth: first by their number
of words, then by their leading words, with every word that holds a digit
taken as a field.  In a leaf that many documents reach, a word that only a small share of the
lines has at its place is a field too; what stays constant is the line's template.
A template that recurs in many documents, alone or in a block of such lines,
between differing neighbours is boilerplate.  It stays in the first document that has it and is dropped from
the others.  Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerlens.llm.store import broadcast_if_small, stored

MAX_BROADCAST_LEAVES = 1 << 20
# A word at its place in this share of a leaf's lines is no value of a field, however large the corpus.
COMMON_SHARE = 0.3


def _words(line: Column) -> Column:
    """Words between spaces and ASCII controls; splitting at one character needs no pattern."""
    for blank in "\t\x0b\x0c\r":
        line = F.replace(line, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _fixed(words: Column) -> Column:
    """A hash of each word, or 0 for a field."""
    return F.transform(words, lambda w: F.when(w.rlike("[0-9]"), 0).otherwise(F.hash(w)))


def split_lines(docs: DataFrame) -> DataFrame:
    """Lines that hold a word: ``doc_id``, ``place`` and ``line``."""
    return (docs.where("doc_id is not null and text is not null")
                .select("doc_id", F.posexplode(F.split("text", "\n")).alias("place", "line"))
                .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")))


def parse_lines(docs: DataFrame, depth: int) -> DataFrame:
    """Place, words and leaf of the tree of every line."""
    rows = split_lines(docs).select("doc_id", "place", _words(F.col("line")).alias("words"))
    return rows.withColumn("leaf", F.xxhash64(F.size("words"), _fixed(F.slice("words", 1, depth))))


def find_boilerplate(docs: DataFrame, min_docs: int, depth: int, constant: float, min_words: int) -> DataFrame:
    """Places (``doc_id``, ``place``) of recurring lines, those of a template's first document left out."""
    lines = parse_lines(docs, depth)
    leaves = (lines.groupBy("leaf", "doc_id").count().groupBy("leaf")
                   .agg(F.count("*").alias("docs"), F.sum("count").alias("lines")).where(F.col("docs") >= min_docs))
    leaves = broadcast_if_small(stored(leaves.select("leaf", "lines"), "line-leaves"), MAX_BROADCAST_LEAVES)
    found = lines.join(leaves.select("leaf"), "leaf").withColumn("words", _fixed(F.col("words")))
    found = stored(found.withColumn("line", F.xxhash64("words")), "leaf-lines")

    # Equal lines are weighed together before their words are compared.
    distinct = found.groupBy("leaf", "line").agg(F.count("*").alias("n"), F.any_value("words").alias("words"))
    spread = distinct.select("leaf", "line", "n", F.posexplode("words").alias("slot", "word")).where("word <> 0")
    spread = stored(spread, "line-words")
    steady = (spread.groupBy("leaf", "slot", "word").agg(F.sum("n").alias("times"))
                    .where(F.col("times") >= min_docs).join(leaves, "leaf")
                    .select("leaf", "slot", "word", (F.col("times") >= COMMON_SHARE * F.col("lines")).alias("common")))
    form, form2 = F.hash("slot", "word").cast("long"), F.hash("word", "slot").cast("long")

    def common(value: Column) -> Column:
        return F.sum(F.when(F.col("common"), value).otherwise(0))

    templates = (spread.join(steady, ["leaf", "slot", "word"]).groupBy("leaf", "line")
                       .agg(F.count("*").alias("steady"), F.struct(F.sum(form), F.sum(form2)).alias("form"),
                            common(F.lit(1)).alias("shared"), F.struct(common(form), common(form2)).alias("shared_form")))
    # Where the words common to the leaf say too little, several templates share it: each word seen often enough counts.
    least = constant * F.col("size")
    sized = found.select("doc_id", "place", "leaf", "line", F.size("words").alias("size"))
    seen = (sized.join(templates, ["leaf", "line"]).where(F.col("steady") >= least)
                 .withColumn("template", F.when(F.col("shared") >= least, F.xxhash64("leaf", "shared_form"))
                                          .otherwise(F.xxhash64("leaf", "form"))))
    seen = stored(seen.select("template", "doc_id", "place", "size").distinct(), "templates")

    def many(rows: DataFrame, column: str) -> DataFrame:
        return (rows.groupBy("template", column).agg(F.min("doc_id").alias("first")).groupBy("template")
                    .agg(F.count("*").alias("n"), F.min("first").alias("first")).where(F.col("n") >= min_docs))

    placed = stored(place_runs(docs, seen.join(many(seen, "doc_id").select("template"), "template")), "line-runs")
    framed = many(placed, "near").unionByName(many(placed, "next")).select("template", "first").distinct()
    return (placed.join(framed, "template").where((F.col("doc_id") > F.col("first")) & (F.col("size") >= min_words))
                  .select("doc_id", "place"))


def place_runs(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``repeated`` lines with hashes of the lines next to them (``next``) and of the nearest that are not repeated (``near``).

    By the second, lines of a fixed block share what surrounds the block; the
    first tells apart documents that hold nothing but repeated lines.
    """
    held = repeated.select("doc_id").distinct()
    lines = split_lines(docs).select("doc_id", "place", F.xxhash64("line").alias("other")).join(held, "doc_id", "left_semi")
    rows = lines.join(repeated, ["doc_id", "place"], "left")
    other = F.when(F.col("template").isNull(), F.col("other"))
    # Both look back over the rows so far: a frame that ends with the document would be read anew for every line.
    before, after = (F.last(other, ignorenulls=True).over(
        Window.partitionBy("doc_id").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow))
        for order in (F.asc("place"), F.desc("place")))
    by_place = Window.partitionBy("doc_id").orderBy("place")
    beside = F.xxhash64(F.lag("other").over(by_place), F.lead("other").over(by_place))
    return (rows.select("template", "doc_id", "place", "size", beside.alias("next"), before.alias("before"), after.alias("after"))
                .where("template is not null")
                .select("template", "doc_id", "place", "size", "next", F.xxhash64("before", "after").alias("near")))


def _without(lines: Column, places: Column) -> Column:
    return F.array_join(F.filter(lines, lambda _, i: ~F.array_contains(places, i)), "\n")


def drop_recurring_lines(docs: DataFrame, min_docs: int = 10, depth: int = 3, constant: float = 0.6,
                         min_words: int = 3) -> DataFrame:
    """``docs`` with recurring lines cut from its ``text``; adds ``dropped_lines``.

    A template recurs if at least ``min_docs`` documents have it, between at
    least as many different pairs of neighbours (the next lines, or the nearest
    that do not recur), so whole copies of a document
    are left for near-duplicate removal.  ``constant`` is the least share of a
    line's words that its template fixes; shorter lines than ``min_words`` are
    kept.  NULL and empty texts, and rows with a NULL doc_id, stay as they are.
    Rows that repeat a doc_id are taken as copies of one document.
    """
    places = find_boilerplate(docs.select("doc_id", "text"), min_docs, depth, constant, min_words)
    cuts = places.groupBy("doc_id").agg(F.collect_set("place").alias("cut")).select(F.struct("doc_id", "cut").alias("_cuts"))
    joined = docs.join(cuts, docs["doc_id"] == F.col("_cuts.doc_id"), "left")
    text = F.when(F.col("_cuts").isNull(), docs["text"]).otherwise(_without(F.split(docs["text"], "\n"), F.col("_cuts.cut")))
    kept = [text.alias(c) if c == "text" else docs[c] for c in docs.columns]
    return joined.select(*kept, F.coalesce(F.size("_cuts.cut"), F.lit(0)).alias("dropped_lines"))
