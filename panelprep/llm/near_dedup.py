"""Near-duplicate texts by min-max hashing.

A text is its set of five-word shingles; two texts are linked if their sets'
Jaccard similarity reaches a limit, given in per cent. Each permutation of the
shingle hashes gives two signature values, its minimum and its maximum, so two
permutations fill a band of 4 values. There are as many bands as it takes for
linked texts to share one except with a probability below 1e-5: 16 for a limit of
85 per cent, 22 for 80.

Texts with equal sets are one node from the start. Within the buckets, pairs aren't
listed. Shingles that no other candidate has bound how similar a text can be to any
other, which settles most texts without a comparison. The rest are compared with
one text of their bucket, the one with the fewest shingles of its own. Only where a
bucket still holds several components, pairs across them that the bound allows are
compared too. All links are confirmed on the full sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.components import components
from panelprep.llm.words import KEY, text_key
from panelprep.session import cut_lineage

SHINGLE = 5
SIMILAR = 85         # per cent, unless another limit is given
MISSED = 1e-5        # how likely texts at the limit may share no band
MAX_WORDS = 500_000  # word hashes kept in a worker; they are dropped beyond this
BLOCK = 1 << 13      # shingles hashed at a time


@lru_cache
def _odd(seed: int, n: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 1 << 63, n, np.uint64) * np.uint64(2) + np.uint64(1)


_PLACES = _odd(5, SHINGLE)


def n_bands(similar: int) -> int:
    """Bands of 4 values needed for a limit of ``similar`` per cent, below 100."""
    return math.ceil(math.log(MISSED) / math.log(1 - (similar / 100) ** 4))


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= MAX_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all five-word shingles; of the whole
    sequence if it has fewer words; none without words."""
    words = (text or "").encode().lower().split()  # on bytes, both only see ASCII
    if not words:
        return np.empty(0, np.uint64)
    ids = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    length = min(len(ids), SHINGLE)
    mixed = np.full(len(ids) - length + 1, length, np.uint64)
    for k in range(length):
        mixed += ids[k:k + len(mixed)] * _PLACES[k]
    mixed ^= mixed >> np.uint64(31)
    mixed *= _PLACES[0]
    mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray, permutations: int) -> np.ndarray:
    """Minimum and maximum of the hashes under each permutation."""
    low = np.full(permutations, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(permutations, np.uint64)
    for start in range(0, len(found), BLOCK):
        values = found[start:start + BLOCK, None] * _odd(7, permutations)
        np.minimum(low, values.min(0), out=low)
        np.maximum(high, values.max(0), out=high)
    return np.concatenate([low, high])


def bands(found: np.ndarray, n: int) -> np.ndarray:
    """One number for each of ``n`` bands of the signature."""
    rows = np.ascontiguousarray(signature(found, 2 * n).reshape(-1, n).T)
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), i) for i, row in enumerate(rows)], np.uint64).view(np.int64)


def sketch(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``doc_id``, key, ``n_shingles``, ``node`` (equal for equal sets) and ``bands``."""
    n = n_bands(similar)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = batch.pop("text").map(shingles)
            yield batch.assign(
                n_shingles=sets.map(len),
                node=sets.map(lambda s: xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63)),
                bands=sets.map(lambda s: bands(s, n) if len(s) else None))
        _hashes.clear()  # the worker lives on

    return docs.select("doc_id", *text_key(), "text").mapInPandas(
        rows, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {KEY[0]} long, {KEY[1]} int, n_shingles long, node long, bands array<long>")


def _sets(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Full shingle sets of the texts that ``nodes`` name by their keys."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"node": batch["node"], "shingles": batch["text"].map(lambda t: shingles(t).view(np.int64))})
        _hashes.clear()

    return docs.select(*text_key(), "text").join(nodes, KEY).select("node", "text").mapInPandas(rows, "node long, shingles array<long>")


def _possible(a: str, b: str, similar: int) -> Column:
    """Whether two texts can be similar enough, given their numbers of shingles
    ``n`` and of those that no other candidate has, ``own``."""
    n_a, own_a, n_b, own_b = (F.col(f"{t}.{c}") for t in (a, b) for c in ("n", "own"))
    return 100 * F.least(n_a - own_a, n_b - own_b) >= similar * F.greatest(n_a + own_b, n_b + own_a)


def _confirmed(pairs: DataFrame, sets: DataFrame, similar: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough."""
    of = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"_{name}"))
    shared = F.size(F.array_intersect("_a", "_b"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(100 * shared >= similar * (F.size("_a") + F.size("_b") - shared)).select("a", "b"))


def find_links(docs: DataFrame, sketches: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """Links ``a``, ``b`` between nodes that connect all similar texts."""
    nodes = (sketches.where("n_shingles > 0").groupBy("node")
             .agg(F.max("n_shingles").alias("n"), F.min(F.struct(*KEY)).alias("key"), F.first("bands").alias("bands")))
    nodes = cut_lineage(nodes.select("node", "n", "key.*", "bands"))
    placed = nodes.select("node", F.posexplode("bands").alias("band", "bucket"))
    shared = placed.groupBy("band", "bucket").count().where("count > 1").drop("count")
    placed = cut_lineage(placed.join(shared, ["band", "bucket"]))
    sets = cut_lineage(_sets(docs, nodes.join(placed.select("node").distinct(), "node").select("node", *KEY)))
    own = (sets.select("node", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node"))
           .where("n = 1").groupBy("node").agg(F.count("*").alias("own")))
    open_nodes = (nodes.join(sets.select("node").distinct(), "node").join(own, "node", "left").select("node", "n", F.coalesce("own", F.lit(0)).alias("own"), "bands")
                  .where(100 * (F.col("n") - F.col("own")) >= similar * F.col("n")))
    members = cut_lineage(placed.join(open_nodes, "node"))

    centre = members.groupBy("band", "bucket").agg(F.min(F.struct("own", "node", "n")).alias("_c")).select("band", "bucket", "_c.*")
    bucket = (F.col("x.band") == F.col("y.band")) & (F.col("x.bucket") == F.col("y.bucket"))
    to_centre = (members.alias("x").join(centre.alias("y"), bucket & (F.col("x.node") != F.col("y.node")) & _possible("x", "y", similar))
                 .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct())
    links = cut_lineage(_confirmed(to_centre, sets, similar))

    parts = components(links)
    members = members.join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = members.groupBy("band", "bucket").agg(F.min("component").alias("_low"), F.max("component").alias("_high")).where("_low < _high")
    members = cut_lineage(members.join(mixed.select("band", "bucket"), ["band", "bucket"]))
    # A pair counts in the first bucket that it shares.
    met_before = F.exists(F.slice(F.zip_with("x.bands", "y.bands", lambda p, q: p == q), F.lit(1), F.col("x.band")), lambda same: same)
    across = (members.alias("x").join(members.alias("y"), bucket & (F.col("x.component") < F.col("y.component")) & _possible("x", "y", similar) & ~met_before)
              .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))
    return links.union(_confirmed(across, sets, similar))


def near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), with texts linked from
    ``similar`` per cent on: ``n_shingles``,
    ``component_id`` (the smallest id that can be reached over links, itself
    included) and ``kept`` (whether that is the row's own id), with the row's key.

    Texts without words, null ones included, have no shingles and no links. Rows
    with a null id take part and are kept if their whole component has no id."""
    sketches = cut_lineage(sketch(docs, similar))
    parts = components(find_links(docs, sketches, similar))
    nodes = (sketches.where("n_shingles > 0").groupBy("node").agg(F.min("doc_id").alias("first_id"))
             .join(parts, "node", "left").withColumn("component", F.coalesce("component", "node")))
    firsts = nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    of_node = nodes.select("node", "component").join(firsts, "component").select("node", "component_id")
    return (sketches.drop("bands").join(of_node, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))).drop("node"))


def drop_near_duplicates(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """``docs`` with one row of each component, with the same columns. Of rows that
    repeat an id and text, one stays."""
    kept = near_duplicates(docs, similar).where("kept").select(*KEY).distinct()
    return docs.select("*", *text_key()).join(kept, KEY, "left_semi").dropDuplicates(KEY).select(*docs.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return near_duplicates(docs, similar=85).select("doc_id", "n_shingles", "component_id", "kept")
