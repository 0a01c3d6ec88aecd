"""From raw documents to a training mix: five stages, each on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.language_id import identify_languages, train_languages
from ledgerlens.llm.line_dedup import drop_recurring_lines
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.ngram_join import join_similar
from ledgerlens.llm.store import stored
from ledgerlens.sources.raw import read_table

# Least share of a document's letters that its main language must hold.
MIN_LANGUAGE_SHARE = 0.5


def _keep(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose doc_id is in ``ids``, or is not (left_anti)."""
    ids = ids.select(F.col("doc_id").alias("_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(F.col("_id")), how)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written mainly in one of the known languages."""
    found = identify_languages(docs, train_languages(docs))
    return _keep(docs, found.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SHARE)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut boilerplate lines; documents that held nothing else go."""
    cut = drop_recurring_lines(docs)
    return (cut.where((F.col("dropped_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]"))
               .withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
               .select(*docs.columns))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-duplicates."""
    groups = join_similar(docs)
    return _keep(docs, groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return _keep(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct(), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and sample documents so that the sources meet their target weights."""
    copies = mix_sources(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.max("copies").alias("_copies"))
    taken = docs.join(copies, docs["doc_id"].eqNullSafe(F.col("_id"))).where("_copies > 0")
    return taken.select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("copy"))


STAGES = [
    ("language identification", identify_language),
    ("line dedup", dedup_lines),
    ("n-gram Jaccard join", dedup_documents),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
