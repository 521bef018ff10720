"""Finds benchmark passages in training texts with a positional inverted index.

A benchmark item leaks where ten consecutive words of it, or all words of a shorter
item, occur in a text. For each such window the rarest of its words in the corpus
are its anchors: one finds exact phrases, several find near matches too where some
of them were changed. Only anchors need postings: each occurrence in the corpus is stored
with its position and the numbers of the benchmark words around it. Joining the
postings with the items' anchors aligns text and item at the same word; what else
agrees on either side gives exact phrases, and word sets that nearly agree give
proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelprep.llm.joins import counted_small
from panelprep.llm.words import KEY, count_words, listed, plain_words, text_key, word_filter
from panelprep.session import cut_lineage, write_run_table

WINDOW = 10
NEAR = 8          # shared words around an anchor that make a proximity match; fewer for items shorter than a window
ANCHORS = 3       # a proximity match lacks two words of a window at most
MOST_ANCHORS = 50_000  # rows of about 250 bytes that may be broadcast; more are joined by a shuffle


def _context(words: str, at: Column) -> list[Column]:
    """Word numbers before (nearest first) and after position ``at``, up to a window less one."""
    reach = WINDOW - 1
    first = F.greatest(at - reach, F.lit(0))
    return [F.reverse(F.slice(words, first + 1, at - first)).alias("before"), F.slice(words, at + 2, F.lit(reach)).alias("after")]


def anchors(docs: DataFrame, items: DataFrame, n: int = ANCHORS) -> DataFrame:
    """The ``n`` rarest words of every window of the items: ``item_id``, ``word``, its
    neighbours by number, and ``least``, the length a match must have."""
    items = (items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), plain_words("text").alias("_words"))
             .distinct().where(F.size("_words") > 0))
    vocabulary = items.select(F.explode("_words").alias("word")).distinct()
    counts = count_words(docs, vocabulary)
    ranked = (items.select("item_id", "_words", F.posexplode("_words").alias("at", "word")).join(counts, "word")
              .groupBy("item_id", "_words").agg(F.sort_array(F.collect_list(F.struct("at", "n", "word"))).alias("_ranked")))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_ranked") - WINDOW + 1, F.lit(1)))
    # Words that the corpus lacks come last: they have no postings, but their neighbours may nearly match.
    by_rarity = F.transform("_ranked", lambda r: F.struct((r.n == 0).alias("absent"), r.n.alias("n"), r.word.alias("word"), r.at.alias("at")))
    ranked = ranked.withColumn("_ranked", by_rarity)
    rarest = F.array_distinct(F.flatten(F.transform(starts, lambda s: F.slice(F.sort_array(F.slice("_ranked", s, F.lit(WINDOW))), 1, n))))
    return (ranked.select("item_id", "_words", F.explode(rarest).alias("_a"))
            .withColumn("_numbers", F.transform("_words", lambda w: F.xxhash64(w)))
            .select("item_id", F.col("_a.word").alias("word"), *_context("_numbers", F.col("_a.at")),
                    F.least(F.size("_words"), F.lit(WINDOW)).alias("least")))


def postings(docs: DataFrame, wanted: DataFrame, items: DataFrame) -> DataFrame:
    """One row per text: its key, ``doc_id``, ``n_words`` and ``postings``, the places
    of ``wanted`` words with their neighbours. Words that no item has are all 0 there."""
    slots, known = word_filter(wanted), word_filter(items.select(F.explode(plain_words("text")).alias("word")))
    docs = docs.select("doc_id", *text_key(), plain_words("text").alias("_words"))
    places = F.filter(F.transform("_words", lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda p: listed(slots, p.word))
    numbers = F.transform("_words", lambda w: F.when(listed(known, w), F.xxhash64(w)).otherwise(F.lit(0)))
    docs = docs.withColumns({"_places": places, "_numbers": numbers})
    return docs.select("doc_id", *KEY, F.size("_words").cast("long").alias("n_words"), F.transform(
        "_places", lambda p: F.struct(p.word.alias("word"), p["at"].alias("at"), *_context("_numbers", p["at"]))).alias("postings"))


def _agreeing(a: str, b: str) -> Column:
    """How many leading words two lists share."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True)  # 0 if nowhere
    return F.when(differs > 0, differs - 1).otherwise(F.size(a))


def find_matches(index: DataFrame, anchored: DataFrame) -> DataFrame:
    """Matches of items in texts: key, ``item_id``, ``exact``, and the ``first`` and
    ``last`` word of the agreeing stretch."""
    places = index.select(*KEY, F.explode("postings").alias("_p")).select(*KEY, "_p.*")
    around = F.concat(*(F.slice(c, F.lit(1), F.col("least") - 1) for c in ("before", "after")))
    item = anchored.withColumn("_around", F.array_distinct(around)).withColumnsRenamed({"before": "_before", "after": "_after"})
    enough = F.floor(NEAR * F.col("least") / WINDOW)
    return (places.join(item, "word")
            .withColumns({"_left": _agreeing("before", "_before"), "_right": _agreeing("after", "_after")})
            .withColumn("exact", F.col("_left") + F.col("_right") + 1 >= F.col("least"))
            .where(F.col("exact") | (F.size(F.array_intersect(around, "_around")) >= enough))
            .select(*KEY, "item_id", "exact", (F.col("at") - F.col("_left")).alias("first"), (F.col("at") + F.col("_right")).alias("last")))


def find_leaks(docs: DataFrame, items: DataFrame, n_anchors: int = ANCHORS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) against ``items``
    (``item_id``, ``text``): ``n_words``, ``n_hit`` (words inside occurring windows),
    ``item_ids`` (sorted strings) of the items with such windows, and ``near_ids`` of
    those with proximity matches only. Null and empty texts have no words and no
    matches; a null item id counts as an empty one. With one anchor a window, all but
    ``near_ids`` is the same."""
    anchored = counted_small(anchors(docs, items, n_anchors), MOST_ANCHORS)
    index = docs.sparkSession.read.parquet(write_run_table(postings(docs, anchored, items), "benchmark_postings"))
    matches = cut_lineage(find_matches(index, anchored).distinct())
    stretches = matches.where("exact").groupBy(*KEY, "first").agg(F.max("last").alias("last"))
    earlier = F.max("last").over(Window.partitionBy(*KEY).orderBy("first").rowsBetween(Window.unboundedPreceding, -1))
    new = F.greatest(F.col("last") - F.greatest(F.col("first") - 1, F.coalesce(earlier, F.lit(-1))), F.lit(0))
    hit = stretches.withColumn("_new", new).groupBy(*KEY).agg(F.sum("_new").alias("n_hit"))
    found = matches.groupBy(*KEY).agg(*(F.sort_array(F.collect_set(F.when(F.col("exact") == exact, F.col("item_id")))).alias(name)
                                        for exact, name in ((True, "item_ids"), (False, "near_ids"))))
    none = F.array().cast("array<string>")
    return (index.drop("postings").join(found, KEY, "left").join(hit, KEY, "left")
            .withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), "item_ids": F.coalesce("item_ids", none),
                          "near_ids": F.coalesce(F.array_except("near_ids", "item_ids"), none)}))


def drop_leaked(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` without any benchmark window, with the same columns."""
    leaked = find_leaks(docs, items, n_anchors=1).where("n_hit > 0").select(*KEY).distinct()
    return docs.select("*", *text_key()).join(leaked, KEY, "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document: counts, and a digest of the items found."""
    docs, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_ids").cast("long").alias("n_near_items"))
