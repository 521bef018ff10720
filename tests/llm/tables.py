"""Small document tables that the tests make up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

#: Null, empty, blank, one word, and repeated rows.
ODD_TEXTS = [None, "", " \n\t ", "word", "word", "é ß 日本 words"]
#: Names that operators use for their own results.
CLASHING = ("n_words", "spans", "node", "word", "count", "n", "kept", "label")
WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ben", "dor", "fal", "gis", "net") for c in ("", "a", "or", "um")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None) -> DataFrame:
    """Texts with ids from 0, a source, a language and columns of clashing names."""
    ids = list(range(len(texts))) if ids is None else ids
    schema = "doc_id long, text string, source string, lang string, " + ", ".join(f"{c} string" for c in CLASHING)
    return spark.createDataFrame([(i, t, "web", "en", *["x"] * len(CLASHING)) for i, t in zip(ids, texts)], schema)
