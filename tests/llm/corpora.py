"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba be bi do du fa ge ko la le mi na no pé ra ri so ta tü ve".split()
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "text_hash",
    "score",
    "size",
    "node",
    "keep",
    "lines",
    "count",
    "copies",
    "rate",
    "language",
    "a.b",
)


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with up to `num_edits` randomly chosen words replaced."""
    rng, tokens = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_corpus_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a corpus from (doc_id, text) rows, adding columns whose names collide with operator internals."""
    docs_df = make_df(spark, "doc_id long, text string", rows)
    return docs_df.select(
        "*",
        lit("xx").alias("lang"),
        *(lit(name).alias(name) for name in CONFLICTING_COLUMNS),
    )
