"""Quality rules for texts: fixed limits, then robust multivariate outliers.

A text fails outright if it has too few words or mostly repeats itself. The others
are described by a vector of transformed statistics. For each language and source,
the minimum-covariance-determinant method estimates centre and covariance from the
three quarters of the texts that lie closest together, so that junk doesn't
distort what counts as usual. Texts too far from the centre in Mahalanobis
distance are rejected.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.words import KEY, spaced_words, text_key
from panelprep.session import cut_lineage

SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED = 50  # per cent of the words

#: Transformed statistics and the standard deviation that each is granted at least. Without it,
#: sources whose texts have no symbols at all would reject a text for a single one. Each is low
#: enough for its statistic to pass ``CUTOFF`` alone; repeated words do from about 40 per cent on.
STATISTICS = {
    "word_length": (lambda: F.log(F.col("word_chars") / F.col("n_words")), 0.10),
    "symbols": (lambda: F.sqrt(F.col("n_symbols") / F.col("word_chars")), 0.04),
    "duplicate_lines": (lambda: F.sqrt(F.col("n_dup_lines") / F.col("n_words")), 0.08),
    "repeated_words": (lambda: F.sqrt(F.col("n_repeat_words") / F.col("n_words")), 0.11),
}
NAMES = tuple(STATISTICS)
GROUP = ("_lang", "_source")

CORE = 0.75          # share of the rows that estimates rest on
CORE_RADIUS = 5.385  # squared distance within which a normal vector of 4 values lies with that probability
STEPS = 4            # concentration steps; each lowers the determinant or leaves it
LEAST_ROWS = 50      # smaller groups of a language are estimated together
CUTOFF = 33.4        # squared distance that a normal vector of 4 values exceeds once in a million


def with_text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with counts over its whole texts: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines with a word that equal an earlier one)
    and ``n_repeat_words`` (words in windows of three that occur twice or more).
    All are 0 for null. Columns of these names are replaced."""
    t = F.coalesce(text, F.lit(""))
    docs = docs.withColumns({
        "_words": spaced_words(text),
        "_lines": F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    docs = docs.withColumn("_windows", F.transform(
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))))
    # Equal windows become neighbours by sorting; most texts have none and skip it.
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))))
    equal = lambda window, i: F.coalesce(window.hash == F.get("_sorted", i).hash, F.lit(False))
    docs = docs.withColumn("_starts", F.sort_array(F.transform(
        F.filter("_sorted", lambda window, i: equal(window, i - 1) | equal(window, i + 1)), lambda window: window.at)))
    covered = F.transform("_starts", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_starts", i + 1) - at, F.lit(3))))
    return docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.translate(t, " \t\n\x0b\x0c\r", "")).cast("long"),
        "n_symbols": (F.length(t) - F.length(F.translate(t, SYMBOLS, ""))).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"),
    }).drop("_words", "_lines", "_windows", "_sorted", "_starts")


def base_failed() -> Column:
    """Too few words, or more than half of them in repeated windows."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def _vectors(counted: DataFrame) -> DataFrame:
    """Adds group keys without nulls and the transformed statistics."""
    return counted.withColumns({
        "_lang": F.coalesce(F.col("lang").cast("string"), F.lit("")),
        "_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
    }).withColumns({f"_{name}": F.when(~base_failed(), make()) for name, (make, _) in STATISTICS.items()})


def _estimate(rows: DataFrame, widen: float) -> DataFrame:
    """Mean and Cholesky factor of the covariance for each group of ``rows``."""
    pairs = [(a, b) for i, a in enumerate(NAMES) for b in NAMES[:i + 1]]
    found = rows.groupBy(*GROUP).agg(
        *(F.avg(f"_{a}").alias(f"m_{a}") for a in NAMES),
        *(F.covar_pop(f"_{a}", f"_{b}").alias(f"c_{a}_{b}") for a, b in pairs))
    for i, a in enumerate(NAMES):
        for j, b in enumerate(NAMES[:i + 1]):
            rest = widen * F.col(f"c_{a}_{b}") - sum((F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in NAMES[:j]), F.lit(0.0))
            floor = STATISTICS[a][1] ** 2
            found = found.withColumn(f"l_{a}_{b}", F.sqrt(F.greatest(rest, F.lit(0.0)) + floor) if a == b else rest / F.col(f"l_{b}_{b}"))
    return found.select(*GROUP, *(f"m_{a}" for a in NAMES), *(f"l_{a}_{b}" for a, b in pairs))


def _with_distance(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """``rows`` with the squared Mahalanobis distance to their group's centre."""
    rows = rows.join(estimates, list(GROUP), "left")
    for i, a in enumerate(NAMES):
        known = sum((F.col(f"l_{a}_{b}") * F.col(f"_y_{b}") for b in NAMES[:i]), F.lit(0.0))
        rows = rows.withColumn(f"_y_{a}", (F.col(f"_{a}") - F.col(f"m_{a}") - known) / F.col(f"l_{a}_{a}"))
    return (rows.withColumn("distance", sum((F.col(f"_y_{a}") ** 2 for a in NAMES), F.lit(0.0)))
            .drop(*(f"_y_{a}" for a in NAMES), *(c for c in estimates.columns if c not in GROUP)))


def usual_texts(counted: DataFrame) -> DataFrame:
    """Robust centre and covariance of each language and source, one row each.

    Groups under ``LEAST_ROWS`` texts share the estimate of their language's small
    groups. Every step aggregates counts and sums, so a source with most of the
    rows is no harder than another."""
    rows = _vectors(counted).where(~base_failed()).select(*GROUP, *(f"_{a}" for a in NAMES))
    sizes = rows.groupBy(*GROUP).count()
    large = sizes.where(F.col("count") >= LEAST_ROWS).select(*GROUP, F.col("_source").alias("_own"))
    key = sizes.join(large, list(GROUP), "left").select(*GROUP, F.coalesce("_own", F.lit("")).alias("_pool"))
    # Every pass below reads these few numbers a text, so they are written once.
    rows = cut_lineage(rows.join(key, list(GROUP)).select("_lang", F.col("_pool").alias("_source"), *(f"_{a}" for a in NAMES)))
    # Start from the rows nearest to the medians, measured by the granted deviations.
    middle = rows.groupBy(*GROUP).agg(*(F.percentile_approx(f"_{a}", 0.5).alias(f"m_{a}") for a in NAMES))
    near = sum(((F.col(f"_{a}") - F.col(f"m_{a}")) / STATISTICS[a][1]) ** 2 for a in NAMES)
    ranked = rows.join(middle, list(GROUP)).withColumn("distance", near)
    # What the core's covariance lacks against all rows of a normal distribution.
    half = CORE_RADIUS / 2
    widen = CORE / (1 - math.exp(-half) * (1 + half + half * half / 2))
    for _ in range(STEPS):
        limit = ranked.groupBy(*GROUP).agg(F.percentile_approx("distance", CORE, 1000).alias("_limit"))
        core = ranked.join(limit, list(GROUP)).where(F.col("distance") <= F.col("_limit"))
        estimates = cut_lineage(_estimate(core, widen))
        ranked = _with_distance(rows, estimates)
    return key.join(estimates.withColumnRenamed("_source", "_pool"), ["_lang", "_pool"]).drop("_pool")


def judge_texts(counted: DataFrame, usual: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """``counted`` with ``base_failed``, ``distance`` (null if failed) and ``kept``."""
    return (_with_distance(_vectors(counted).drop("distance"), usual)
            .withColumns({"base_failed": base_failed(), "kept": ~base_failed() & (F.coalesce("distance", F.lit(0.0)) <= cutoff)})
            .drop(*GROUP, *(f"_{a}" for a in NAMES)))


def count_texts(docs: DataFrame) -> DataFrame:
    """Counts of all texts and their keys without the texts, written once for the passes to come."""
    return cut_lineage(with_text_counts(docs.select("doc_id", "lang", "source", "text", *text_key())).drop("text"))


def keep_good_texts(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with the same columns."""
    counted = count_texts(docs)
    kept = judge_texts(counted, usual_texts(counted)).where("kept").select(*KEY).distinct()
    return docs.select("*", *text_key()).join(kept, KEY, "left_semi").select(*docs.columns)


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document."""
    counted = count_texts(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return judge_texts(counted, usual_texts(counted)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")
