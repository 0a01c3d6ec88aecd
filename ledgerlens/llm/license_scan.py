"""Licences of source files: TF-IDF match of notices, headers and licence texts to templates, then inheritance.

Everything runs on built-in column functions; the templates are the only
table that is sent to every task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ledgerlens.llm.license_texts import license_templates
from ledgerlens.llm.store import stored

LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)([.-][^/]*)?$"
_NOTICE = r"(?i)licen[sc]|copyright|redistribut|permission|CC0"
# A comment between marks; and the breaks before lines that are no line comments.
_COMMENT = r"(?s)/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\""
_NO_COMMENT = r"\n(?![ \t]*(?:#|//|\*|;|--|%))"
_TERM = r"[\p{L}\p{N}]+(?:\.[0-9]+)?"


def terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM), F.lit(0))


def template_weights(spark: SparkSession, templates: list[tuple[str, str]]) -> DataFrame:
    """TF-IDF weight of each term of each template, each template at length 1: ``template``, ``license``, ``term``, ``weight``, ``idf``."""
    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
    tf = (rows.select("template", "license", F.explode(terms(F.col("notice"))).alias("term"))
              .groupBy("template", "license", "term").count())
    idf = tf.groupBy("term").agg((F.log(F.lit(1.0 + len(templates)) / (1 + F.count("*"))) + 1).alias("idf"))
    tf = tf.join(idf, "term").withColumn("weight", F.col("count") * F.col("idf"))
    norm = tf.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return tf.join(norm, "template").select("template", "license", "term", (F.col("weight") / F.col("norm")).alias("weight"), "idf")


def passages(path: Column, text: Column) -> Column:
    """What may declare a licence: lines, paragraphs, comments, and the whole of a licence file."""
    parts = F.concat(F.split(text, "\n"), F.split(text, r"\n[ \t\r]*\n"), F.split(text, _NO_COMMENT),
                     F.regexp_extract_all(text, F.lit(_COMMENT), F.lit(0)),
                     F.when(path.rlike(LICENSE_FILE), F.array(text)).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(_NOTICE)))


def match_notices(files: DataFrame, templates: dict[str, list[str]], min_cosine: float) -> DataFrame:
    """The licence that a file's own text names: ``path``, ``license``, ``cosine``.

    Each passage that may declare one is compared by itself, so a short header
    in a long file counts in full.
    """
    templates = [(name, text) for name, texts in templates.items() for text in texts]
    weights = template_weights(files.sparkSession, templates)
    lines = (files.where(F.col("text").rlike(_NOTICE))
                  .select("path", F.posexplode(passages(F.col("path"), F.col("text"))).alias("line", "notice"))
                  # All that follows is counted within a passage, so its terms need no dealing of their own.
                  .repartition("path", "line"))
    counts = (lines.select("path", "line", F.explode(terms(F.col("notice"))).alias("term"))
                   .groupBy("path", "line", "term").count())
    idf = weights.select("term", "idf").distinct()
    # A term of no template still makes the line longer, as the rarest would.
    other = 1.0 + math.log(1.0 + len(templates))
    sized = (counts.join(F.broadcast(idf), "term", "left")
                   .withColumn("w", F.col("count") * F.coalesce("idf", F.lit(other))))
    vector = F.broadcast(weights.groupBy("term").agg(F.collect_list(F.struct("template", "license", "weight")).alias("in")))
    dots = (sized.join(vector, "term", "left")
                 .select("path", "line", (F.col("w") ** 2).alias("square"), "w", F.explode_outer("in").alias("in")))
    norm = sized.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    score = (dots.where("in is not null").groupBy("path", "line", "in.template", "in.license")
                 .agg(F.sum(F.col("w") * F.col("in.weight")).alias("dot")).join(norm, ["path", "line"])
                 .withColumn("cosine", F.col("dot") / F.col("norm")).where(F.col("cosine") >= min_cosine))
    best = score.groupBy("path").agg(F.max(F.struct("cosine", "license")).alias("best"))
    return best.select("path", "best.license", "best.cosine")


def parent(path: Column) -> Column:
    """The directory that holds ``path``; empty at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, min_cosine: float = 0.6) -> DataFrame:
    """Per row of ``files`` (path, text): ``license``, its ``cosine`` and the ``basis``.

    ``templates`` holds the texts that declare each licence.  The basis is
    ``own`` if a notice, header or licence text in the file names the licence,
    ``inherited`` if the nearest directory above with a licence file does
    (``license_dir``), and NULL, like the licence, if neither does.  Among
    several licence files of a directory the best match counts, ties by name.
    NULL and empty texts have no notice; a NULL path inherits nothing.  Rows
    that repeat a path share the best notice of them.  Other columns are ignored.
    """
    files = files.select("path", "text")
    own = stored(match_notices(files.where("path is not null"), templates or license_templates(), min_cosine), "file-licenses")
    declared = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(parent(F.col("path")).alias("above"))
                   .agg(F.max(F.struct("cosine", "license")).alias("given")))
    # Directories are few next to their files, so each looks for its licence once.
    folders = files.where("path is not null").select(parent(F.col("path")).alias("dir")).distinct()
    parts = F.split("dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (folders.select("dir", F.explode(F.array_distinct(above)).alias("above")).join(declared, "above")
                      .groupBy("dir").agg(F.max_by(F.struct("above", "given"), F.length("above")).alias("from")))
    found = (files.select("path", parent(F.col("path")).alias("dir"))
                  .join(own.withColumnRenamed("path", "named"), F.col("path") == F.col("named"), "left")
                  .join(nearest, "dir", "left"))
    inherited = F.col("license").isNull() & F.col("from").isNotNull()
    return found.select(
        "path", F.coalesce("license", "from.given.license").alias("license"),
        F.coalesce("cosine", "from.given.cosine").alias("cosine"),
        F.when(F.col("license").isNotNull(), "own").when(inherited, "inherited").alias("basis"),
        F.when(inherited, F.col("from.above")).alias("license_dir"))
