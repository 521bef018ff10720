"""How far the words of a source depart from those of other sources and of its language.

Terms are runs of letters. Each language keeps the terms that several of its texts
have. A source's profile gives every kept term a share of a billion parts, with one
occurrence added to each term. The gap between two profiles is the sum over all
terms of (p - q)^2 / q, in whole numbers, so that results don't depend on the order
of sums.

Summing over all terms for each pair of sources would visit every term once a pair.
Instead, the terms of a language form a frequent-pattern tree: a term is the list of
its non-zero counts, ordered by source, and terms whose lists begin alike share a
path. A pair's sum starts from the value that it would have if no term occurred in
either source. Each node then adds what its count changes, multiplied by the number
of terms that pass it, and each node with an ancestor adds what the two counts change
together. Most terms are rare and differ in few ways, so the tree is far smaller than
the table of terms.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelprep.llm.joins import as_text, counted_small
from panelprep.llm.words import UPPER
from panelprep.session import cut_lineage, write_run_table

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_TEXTS = 3        # texts of a language that must have a term
PARTS = 1_000_000_000  # what the shares of a profile add up to, nearly
TOP_TERMS = 200        # terms reported for each source
MOST_COUNTED = 300_000  # terms counted in a worker before it hands them on

_COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "term": pa.string(), "n": pa.int64(), "n_texts": pa.int64()})
_find_terms = re.compile(TERM).findall
_LOWER = str.maketrans(UPPER, UPPER.lower())


def terms_of(text: str | None) -> list[str]:
    """Runs of letters and characters outside ASCII, with only A-Z lower-cased."""
    text = text or ""
    return _find_terms(text.lower() if text.isascii() else text.translate(_LOWER))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), found in occurrences.items():
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * len(found), "source": [source] * len(found), "term": list(found), "n": list(found.values()),
                "n_texts": list(map(texts[lang, source].__getitem__, found))}, _COUNTS)
        occurrences.clear()
        texts.clear()

    occurrences, texts = defaultdict(Counter), defaultdict(Counter)
    for batch in batches:
        for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
            terms = terms_of(text)
            occurrences[lang, source].update(terms)
            texts[lang, source].update(set(terms))
            if len(occurrences[lang, source]) > MOST_COUNTED:
                yield from counted()
        if sum(map(len, occurrences.values())) > MOST_COUNTED:
            yield from counted()
    yield from counted()


def kept_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``term`` and ``row``: its counts by source, in the order of sources."""
    counts = docs.select("lang", "source", "text").mapInArrow(_count, "lang string, source string, term string, n long, n_texts long")
    # Dealt by language and term, the rows stay in place for both sums.
    by_source = counts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_texts").alias("n_texts"))
    return (by_source.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "n"))).alias("row"), F.sum("n_texts").alias("n_texts"))
            .where(F.col("n_texts") >= LEAST_TEXTS).drop("n_texts"))


def _share(n: Column | str, total: Column | str, terms: Column | str) -> Column:
    """A term's share with ``n`` occurrences among ``total`` of so many ``terms``."""
    n, total, terms = (F.col(c) if isinstance(c, str) else c for c in (n, total, terms))
    whole = F.greatest(total + terms, F.lit(1))
    div = lambda kind: F.call_function("div", F.lit(PARTS).cast(kind) * (n + 1).cast(kind), whole.cast(kind))
    return F.lit(1) + F.when(n < PARTS, div("long")).otherwise(div("decimal(19,0)"))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def profiles(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Each ``lang`` and ``source`` with its number of kept occurrences ``total``, the
    language's ``n_terms`` and ``unseen``, the share of a term that it lacks."""
    totals = terms.select("lang", F.explode("row").alias("_r")).groupBy("lang", "_r.source").agg(F.sum("_r.n").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("n_terms"))
    return (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
            .na.fill(0, ["total", "n_terms"]).withColumn("unseen", _share(F.lit(0), "total", "n_terms")))


def _of(groups: DataFrame, name: str) -> DataFrame:
    """``groups`` for joining as the source ``name``."""
    return groups.select("lang", F.col("source").alias(name), F.struct("total", "n_terms", "unseen").alias(f"_{name}"))


def source_gaps(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The gap of each ``source`` from each other one of its language, ``item``."""
    patterns = terms.groupBy("lang", "row").agg(F.count("*").alias("terms"))
    paths = F.transform(F.sequence(F.lit(1), F.size("row")), lambda length: F.slice("row", F.lit(1), length))
    nodes = (patterns.select("lang", "terms", F.explode(paths).alias("path")).groupBy("lang", "path").agg(F.sum("terms").alias("terms"))
             .select("lang", "terms", F.element_at("path", -1).alias("node"), F.slice("path", F.lit(1), F.size("path") - 1).alias("above")))
    single = patterns.select("lang", "terms", F.explode("row").alias("node")).groupBy("lang", "node").agg(F.sum("terms").alias("terms")).select("lang", "node.*", "terms")
    double = nodes.select("lang", "terms", F.col("node.source").alias("source"), F.col("node.n").alias("n_a"), F.explode("above").alias("_up")).select(
        "lang", "terms", "source", "n_a", F.col("_up.source").alias("item"), F.col("_up.n").alias("n_b"))

    pairs = counted_small(_of(groups, "source").join(_of(groups, "item"), "lang").where("source <> item"))
    share = lambda n, name: _share(n, f"_{name}.total", f"_{name}.n_terms")
    p0, q0 = F.col("_source.unseen"), F.col("_item.unseen")
    value = lambda gap: (F.col("terms") * gap).alias("value")
    parts = [
        pairs.select("lang", "source", "item", (F.col("_source.n_terms") * _gap(p0, q0)).alias("value")),
        single.join(pairs, ["lang", "source"]).select("lang", "source", "item", value(_gap(share("n", "source"), q0) - _gap(p0, q0))),
        single.withColumnRenamed("source", "item").join(pairs, ["lang", "item"])
        .select("lang", "source", "item", value(_gap(p0, share("n", "item")) - _gap(p0, q0))),
    ]
    p, q = share("n_a", "source"), share("n_b", "item")
    double = double.join(pairs, ["lang", "source", "item"]).select("lang", "source", "item", "terms", "_source", "_item", p.alias("p"), q.alias("q"))
    change = lambda p, q, p0, q0: F.sum(F.col("terms") * (_gap(p, q) - _gap(p, q0) - _gap(p0, q) + _gap(p0, q0)))
    p, q = F.col("p"), F.col("q")
    double = double.groupBy("lang", "source", "item").agg(change(p, q, p0, q0).alias("there"), change(q, p, q0, p0).alias("back"))
    parts.append(double.select("lang", F.explode(F.array(
        F.struct("source", "item", F.col("there").alias("value")),
        F.struct(F.col("item").alias("source"), F.col("source").alias("item"), F.col("back").alias("value")))).alias("_v")).select("lang", "_v.*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Terms that a source uses more than its language does, with the gap of each."""
    langs = groups.groupBy("lang").agg(F.sum("total").alias("lang_total"))
    known = counted_small(groups.drop("unseen").join(langs, "lang"))
    total = F.aggregate("row", F.lit(0).cast("long"), lambda n, r: n + r.n)
    found = terms.select("lang", F.col("term").alias("item"), total.alias("n_all"), F.explode("row").alias("_r")).select("lang", "item", "n_all", "_r.*")
    found = found.join(known, ["lang", "source"]).select(
        "lang", "source", "item", _share("n", "total", "n_terms").alias("p"), _share("n_all", "lang_total", "n_terms").alias("q"))
    return found.where("p > q").select("lang", "source", "item", _gap(F.col("p"), F.col("q")).alias("value"))


def audit_sources(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """For each ``lang`` and ``source`` of ``docs``, ranked by ``value``: in part ``pair``
    its gap from every other source of the language, in part ``term`` the ``top_terms``
    terms that set it apart from its language.

    Null texts, languages and sources count as empty; other columns are ignored.
    Sources without kept terms are compared too; a language without any has gaps of 0.
    Repeated rows count as often as they occur. No rows give no rows."""
    docs = docs.select(as_text("lang"), as_text("source"), as_text("text"))
    terms = docs.sparkSession.read.parquet(write_run_table(kept_terms(docs), "kept_terms"))
    groups = cut_lineage(profiles(docs, terms))
    rank = lambda df, part: df.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank"))
    # The limit also cuts each source's terms before they are brought together.
    return rank(source_gaps(terms, groups), "pair").unionByName(
        rank(typical_terms(terms, groups), "term").where(F.col("rank") <= top_terms))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
