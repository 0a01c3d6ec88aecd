"""Small document sets for the tests; every text in them is made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, key string, term string, n long"


def prose(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def frame(spark: SparkSession, texts, langs=None, sources=None, ids=None) -> DataFrame:
    """Documents with extra columns whose names operators use themselves."""
    rows = [(i if ids is None else ids[i], t, langs[i] if langs else None, sources[i] if sources else "s", "k", "t", 7)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def passages(seed: int = 3) -> list:
    """Texts that share passages, with copies, odd texts and a NULL."""
    rng = random.Random(seed)
    shared = [prose(rng, 60), prose(rng, 55), prose(rng, 130)]
    texts = []
    for i in range(40):
        parts = [prose(rng, rng.randrange(5, 90))]
        for p in rng.sample(shared, rng.randrange(0, 3)):
            words = p.split()
            a = rng.randrange(0, 12)
            parts += [" ".join(words[a:len(words) - rng.randrange(0, 8)]), prose(rng, rng.randrange(0, 30))]
        texts.append("\n".join(parts))
    texts += [texts[3], texts[3], None, "", " \t\n ", "one", "x " * 300, "x " * 200, " 　 a\x1cb É" * 70]
    return texts
