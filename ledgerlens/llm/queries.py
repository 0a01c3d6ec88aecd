"""Corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.decontamination import find_leaks
from ledgerlens.llm.filter_audit import audit_filters
from ledgerlens.llm.language_id import identify_languages, train_languages
from ledgerlens.llm.line_dedup import drop_recurring_lines
from ledgerlens.llm.mixing import mix_sources
from ledgerlens.llm.ngram_join import join_similar
from ledgerlens.llm.packing import pack_sequences
from ledgerlens.llm.quality_rules import apply_quality_rules
from ledgerlens.llm.store import broadcast_if_small, stored
from ledgerlens.llm.substring_dedup import digest, remove_repeats
from ledgerlens.llm.token_counts import count_tokens
from ledgerlens.llm.vector_codes import compress_vectors
from ledgerlens.sources.raw import read_table

TOKEN_MODEL = "piece_bpe_32k.model"
PACKED_MODEL = "byte_bpe_50k.json"
# Labels whose sums may be sent to every task; more are joined through a shuffle.
MAX_BROADCAST_LABELS = 100_000


def fold_of(doc_id: Column, folds: int) -> Column:
    """A document's fold, from a checksum of its id; a NULL id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string")), F.lit(0)) % folds


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4096 tokens."""
    return count_tokens(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], TOKEN_MODEL))


def quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    return apply_quality_rules(read_table(spark, sf_dir, "documents"))


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 5) == 0
    found = identify_languages(docs, train_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans", "labelled_spans")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document."""
    mixed = mix_sources(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that every document loses to passages of 50 words found in earlier documents."""
    return digest(remove_repeats(read_table(spark, sf_dir, "documents")))


def ngram_jaccard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85% of their 4-word shingles."""
    return join_similar(read_table(spark, sf_dir, "documents"), n=4, percent=85)


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, sf_dir, "documents"))


def decontamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, edited or not."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five document filters remove in every order, per language, and what good documents that costs."""
    return audit_filters(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A code of eight bytes for every embedding, with its error and that of all vectors of its label."""
    codes, books = compress_vectors(read_table(spark, sf_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    sums = stored(codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    books_hash = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(broadcast_if_small(sums, MAX_BROADCAST_LABELS), F.col("label").eqNullSafe(F.col("_label")))
                 .select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
                         F.lit(books_hash).alias("codebooks_sha256")))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2048 tokens."""
    pieces = pack_sequences(read_table(spark, sf_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], PACKED_MODEL))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
