"""Token counts of documents under a sentencepiece BPE model, without encoding each text.

No piece of such a model spans a space that follows another character, nor a
line break.  A text therefore encodes to the pieces of its pre-tokens (a run
of spaces with the word after it, or a line break), one after the other.  Each
distinct pre-token of the corpus is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from ledgerlens.llm.store import stored
from ledgerlens.llm.terms import count_terms, sum_weights
from ledgerlens.session import ship_package

_PRETOKEN = re.compile(rb" *[^ \n]+| +|\n")
_SPACE = "▁"  # how the pieces write a space


def pretokens(text: str) -> list[bytes]:
    """Cut ``text`` where no piece can reach across; a space is put in front, as the model does."""
    return _PRETOKEN.findall((" " + text.replace(_SPACE, " ")).encode()) if text else []


def _checked(model: bytes):
    """The model's processor, if its pieces and normalisation allow counting by pre-token."""
    import sentencepiece
    sp = sentencepiece.SentencePieceProcessor(model_proto=model)
    across = re.compile(f"[^{_SPACE}]{_SPACE}|\n.|.\n", re.S)
    if any(across.search(sp.id_to_piece(i)) for i in range(sp.get_piece_size())):
        raise ValueError("a piece of this model spans two pre-tokens")
    if sp.normalize(" ﬁ  x ") != f"{_SPACE}{_SPACE}ﬁ{_SPACE}{_SPACE}x{_SPACE}":
        raise ValueError("this model rewrites texts before it encodes them")
    return sp


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096, max_frequent: int = 1 << 18) -> DataFrame:
    """Per doc_id: UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    NULL and empty texts have no tokens.  Rows that share a doc_id (NULL
    included) count together as one document; other columns are ignored.
    ``max_frequent`` bounds the pre-token counts that are sent to every task.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file, "rb") as f:
        model = f.read()
    _checked(model)
    docs = docs.select("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sp = _checked(model)
        # A line break in front keeps the model from adding a space of its own.
        extra = len(sp.encode("\n"))
        for batch in batches:
            texts = ["\n" + t for t in pc.cast(batch.column("term"), pa.string()).to_pylist()]
            sizes = [float(len(ids) - extra) for ids in sp.encode(texts, num_threads=1)]
            yield pa.record_batch([batch.column("term"), batch.column("n"), pa.array(sizes, pa.float64())],
                                  ["term", "n", "pieces"])

    terms = count_terms(docs.withColumn("counted", F.lit(True)), pretokens).select("term", "n")
    pieces = stored(terms.mapInArrow(encode, "term binary, n long, pieces double"), "pieces")
    sums = sum_weights(docs, pretokens, pieces, ["pieces"], max_frequent)
    return sums.select("doc_id", F.col("bytes").alias("n_bytes"), F.col("pieces").cast("long").alias("n_tokens"),
                       (F.col("pieces") > limit).alias("over_limit"))
