"""Words and text keys as column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = r"[\x20\x09-\x0D]+"
# What separates words made of letters, digits and characters outside ASCII, before lower-casing.
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def ascii_lower(text: Column | str) -> Column:
    """Lower-cases A-Z only. Texts without other letters take the quick way."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def spaced_words(text: Column | str) -> Column:
    """Words between white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE), "")


def plain_words(text: Column | str) -> Column:
    """Lower-case words of letters, digits and characters outside ASCII; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), NOT_ALPHANUMERIC), "")


#: Columns that tell rows apart by id and text, so that repeated ids don't mix and repeated rows agree.
KEY = ["_key1", "_key2"]


def text_key() -> list[Column]:
    return [F.xxhash64("doc_id", "text").alias(KEY[0]), F.hash("text", "doc_id").alias(KEY[1])]


SLOTS = 1 << 18  # size of a word filter in bytes, whatever the number of words


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(SLOTS)).cast("int")


def word_filter(words: DataFrame) -> Column:
    """A constant with one byte for each slot that holds a value of ``word``. At
    most ``SLOTS`` numbers reach the driver."""
    slots = bytearray(SLOTS)
    for row in words.select(_slot(F.col("word")).alias("slot")).distinct().collect():
        slots[row.slot] = 1
    return F.lit(slots)


def listed(slots: Column, word: Column) -> Column:
    """Whether ``word`` may be in the filter; words that are always pass."""
    return F.substring(slots, _slot(word) + 1, 1) == F.lit(bytearray(b"\1"))


def count_words(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each distinct ``word`` of ``vocabulary`` occurs in the texts, as ``n``.
    Other words are dropped before any are brought together."""
    slots = word_filter(vocabulary)
    counts = docs.select(F.explode(F.filter(plain_words("text"), lambda w: listed(slots, w))).alias("word")).groupBy("word").count()
    return vocabulary.join(counts, "word", "left").select("word", F.coalesce("count", F.lit(0)).alias("n"))
