"""Verdicts for URLs from a list of canonical URLs and site sections.

A listed section is a host and a path that ends with a slash, such as
``example.com/de/``. It fits its host and all subdomains, and every path that
starts with its own; the longest section that fits decides (of equally long ones, the
last in alphabetical order). Where none fits, a listed page such as
``example.com/bad.html`` decides for the URLs with exactly its host and path.
The entries a URL could match are few and can be
written down from the URL alone. A blocked Bloom filter of the list drops nearly all
of them that aren't listed; a hash join with the list then removes the false
positives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm import bloom
from panelprep.llm.words import UPPER

# Sections of the registered example domains: entry and verdict.
EXAMPLE_LIST = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def split_url(pages: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` with ``host`` (A-Z lower-cased) and ``path``, both empty for null
    and for anything without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substr(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    return pages.withColumns({
        "host": F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, UPPER.lower()),
        "path": F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1),
    })


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, ``rule`` (the entry that decided, or null) and
    ``verdict``. ``listed`` has ``rule`` and ``verdict``; of entries listed twice
    the smaller verdict holds. Columns of ``pages`` with these names are replaced."""
    listed = listed.where(F.col("rule").contains("/")).groupBy("rule").agg(F.min("verdict").alias("verdict"))
    # How many labels and slashes sections have bounds what a long URL is tried against.
    shape = listed.where(F.col("rule").endswith("/")).agg(F.max(F.size(F.split(F.substring_index("rule", "/", 1), r"\."))), F.max(F.size(F.split("rule", "/")) - 1)).first()
    labels, slashes = shape[0] or 1, shape[1] or 1
    hosts = F.transform(F.sequence(F.lit(1), F.lit(labels)), lambda n: F.call_function("substring_index", F.col("host"), F.lit("."), -n))
    paths = F.transform(F.sequence(F.lit(1), F.lit(slashes)), lambda n: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), n), F.lit("/")))
    # Beyond its last slash a path gives itself and one more slash; only true beginnings count.
    paths = F.filter(paths, lambda p: F.col("path").startswith(p))
    bits = bloom.build(listed, "rule")
    pages = split_url(pages.drop("rule", "verdict"), url)
    pages = pages.withColumn("_tried", F.array_distinct(F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))))
    # Only pages that may be listed themselves are told apart from the rest of their section.
    page = F.concat("host", "path")
    pages = pages.withColumn("_tried", F.when(
        ~page.endswith("/") & bloom.may_contain(bits, page), F.array_append("_tried", page)).otherwise(F.col("_tried")))
    # Pages of one site section try the same entries: each set is looked up once, so a busy site is one row here.
    tried = pages.select("_tried").distinct().select("_tried", F.explode("_tried").alias("rule"))
    possible = tried.where(bloom.may_contain(bits, F.col("rule")))
    decided = (possible.join(listed.hint("shuffle_hash"), "rule").groupBy("_tried")
               .agg(F.max_by(F.struct("rule", "verdict"), F.struct(F.col("rule").endswith("/"), F.length("rule"), "rule")).alias("_by")))
    return (pages.join(decided, "_tried", "left")
            .withColumns({"rule": F.col("_by.rule"), "verdict": F.coalesce("_by.verdict", F.lit(default))})
            .drop("_tried", "_by"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judges the URL of every page by ``EXAMPLE_LIST``."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    listed = spark.createDataFrame(EXAMPLE_LIST, "rule string, verdict string")
    return judge_urls(pages, listed).select("page_id", "host", "path", "rule", "verdict")
