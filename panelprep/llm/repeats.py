"""Removes long passages that occur more than once in a corpus.

A byte goes if it lies in a string of 200 bytes that also starts anywhere else, in
the same text or another one. Nothing is compared pairwise and no position of the
corpus is sorted on its own:

1. Each 200-byte window is represented by the smallest hash of the 32-byte strings
   in it, its seed. Equal windows have equal seeds. Neighbouring windows mostly share
   one, so a text becomes a few runs of windows, each with a hash of all its bytes.
2. Runs that occur twice repeat as a whole. Runs whose seed is found nowhere else
   don't repeat. Left are runs at the borders of repeated passages.
3. Of each distinct run left, the bytes are fetched, runs with the same seed are
   brought together in blocks of bounded size, and their windows are compared. Where
   a seed has several blocks, windows are counted across them as well.

Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.words import KEY, listed, text_key, word_filter
from panelprep.session import cut_lineage

LENGTH = 200  # bytes
SEED = 32
BLOCK = 1 << 14  # runs of one seed compared in one go; about 100 MB while it lasts

_values = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


class ByteHashes:
    """Hashes of all substrings of ``data``, from running sums modulo 2**64."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data)
        if len(self.powers) <= n:
            one = np.ones(1, np.uint64)
            ByteHashes.powers = np.cumprod(np.concatenate([one, np.full(2 * n, _STEP)]))
            ByteHashes.inverses = np.cumprod(np.concatenate([one, np.full(2 * n, _BACK)]))
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_values[np.frombuffer(data, np.uint8)] * self.powers[:n], out=self.sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverses[start])

    def of_length(self, length: int) -> np.ndarray:
        """Of the strings of one length at every start."""
        n = len(self.sums) - length
        return _mixed((self.sums[length:] - self.sums[:n]) * self.inverses[:n])


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> np.uint64(32)
    h *= _values[1] | np.uint64(1)
    h ^= h >> np.uint64(29)
    return h


def runs(data: bytes) -> pd.DataFrame:
    """Runs of neighbouring windows with one ``seed``: ``start``, number of windows
    ``n``, hash of all their bytes ``whole``, and ``loops``, whether a window
    equals another one of its own run."""
    hashes = ByteHashes(data)
    grams = hashes.of_length(SEED)
    low, width, wanted = grams, 1, LENGTH - SEED + 1
    while width < wanted:
        step = min(width, wanted - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    starts = np.flatnonzero(np.concatenate([[True], low[1:] != low[:-1]]))
    ends = np.append(starts[1:], len(low))
    loops = np.zeros(len(starts), bool)
    windows = hashes.of_length(LENGTH)
    ordered = np.sort(windows)
    if (ordered[1:] == ordered[:-1]).any():  # few texts repeat themselves
        # Runs are stretches, so of equal windows in order two neighbours share a run if any do.
        order = np.argsort(windows, kind="stable")
        run = np.searchsorted(starts, order, "right") - 1
        loops[run[1:][(windows[order[1:]] == windows[order[:-1]]) & (run[1:] == run[:-1])]] = True
    return pd.DataFrame({"seed": low[starts].view(np.int64), "whole": hashes.between(starts, ends + LENGTH - 1).view(np.int64),
                         "start": starts, "n": ends - starts, "loops": loops})


def _all_runs(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for key, text in zip(batch[KEY[0]], batch["text"]):
                if text and len(data := text.encode()) >= LENGTH:
                    found.append(runs(data).assign(key=key))
                if len(found) == 500:
                    yield pd.concat(found)
                    found = []
            if found:
                yield pd.concat(found)

    return docs.select(*text_key(), "text").mapInPandas(rows, "seed long, whole long, start int, n int, loops boolean, key long")


def _repeated_windows(passages: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Stretches of windows that occur twice among ``passages`` (whole blocks), and
    for blocks that aren't alone each distinct window with a place where it is single."""
    data = b"".join(passages["data"])
    n, sizes = passages["n"].to_numpy(np.int64), passages["data"].map(len).to_numpy(np.int64)
    owner = np.repeat(np.arange(len(n)), n)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
    hashes = ByteHashes(data).of_length(LENGTH)[(np.cumsum(sizes) - sizes)[owner] + offset]
    # Blocks of one seed must not see each other here, or the result would depend on their order.
    hashes ^= _mixed(passages["block"].to_numpy(np.uint64))[owner]
    _, first, which, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    occurs = np.bincount(which, passages["copies"].to_numpy()[owner])
    at = passages["start"].to_numpy(np.int64)[owner] + offset
    key = passages["key"].to_numpy()[owner]
    twice = (occurs >= 2)[which]
    new = np.flatnonzero(twice & np.concatenate([[True], ~twice[:-1] | (owner[1:] != owner[:-1])]))
    last = np.flatnonzero(twice & np.concatenate([~twice[1:] | (owner[1:] != owner[:-1]), [True]]))
    inside = pd.DataFrame({"key": key[new], "start": at[new], "n": at[last] - at[new] + 1})
    split = first[passages["blocks"].to_numpy()[owner[first]] > 1]
    plain = hashes[split] ^ _mixed(passages["block"].to_numpy(np.uint64))[owner[split]]
    across = pd.DataFrame({"key": key[split], "start": at[split], "n": np.where(twice[split], 0, 1), "window": plain.view(np.int64)})
    return inside, across


def _compare(passages: DataFrame) -> DataFrame:
    """Applies ``_repeated_windows`` to partitions sorted by seed and block, some whole blocks at a time."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            border = np.flatnonzero((np.diff(rest["seed"]) != 0) | (np.diff(rest["block"]) != 0))
            if len(border):
                yield from _repeated_windows(rest[:border[-1] + 1])
                rest = rest[border[-1] + 1:].reset_index(drop=True)
        if rest is not None and len(rest):
            yield from _repeated_windows(rest)

    def shaped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in rows(batches):
            yield found.assign(window=found["window"] if "window" in found else None).astype({"window": "Int64"})

    return (passages.repartition("seed", "block").sortWithinPartitions("seed", "block")
            .mapInPandas(shaped, "key long, start int, n int, window long"))


def _with_lists(docs: DataFrame, lists: DataFrame) -> DataFrame:
    """Texts joined with what ``lists`` has for their keys. Most texts that it has
    nothing for are left out before the join."""
    slots = word_filter(lists.select(F.col("key").alias("word")))
    return docs.where(listed(slots, F.col("key"))).join(lists, "key")


def repeated_stretches(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``key`` (first part of the text's key) and ``spans``: start and number of the
    windows that also start elsewhere, in any order."""
    found = cut_lineage(_all_runs(docs))
    kinds = found.groupBy("seed", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("key", "start", "n")).alias("one"), F.max("loops").alias("loops"))
    seeds = kinds.groupBy("seed").agg(F.count("*").alias("kinds"), F.min("copies").alias("fewest"), F.max("copies").alias("most"), F.max("loops").alias("_loops"))
    seeds = seeds.where("kinds > 1 OR most > 1 OR _loops").drop("_loops")
    kinds = cut_lineage(kinds.join(seeds, "seed"))
    whole = found.join(kinds.where("copies > 1").select("seed", "whole"), ["seed", "whole"]).select("key", "start", "n")

    blocks = F.ceil(F.col("kinds") / block).cast("int")
    border = (kinds.where("(kinds > 1 AND fewest = 1) OR (loops AND copies = 1)")
              .select("seed", "copies", blocks.alias("blocks"), F.pmod(F.xxhash64("whole"), blocks).cast("int").alias("block"), "one.*"))
    wanted = border.groupBy("key").agg(F.collect_list(F.struct("seed", "copies", "blocks", "block", "start", "n")).alias("runs"))
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.col("text").cast("binary").alias("bytes"))
    cut = F.transform("runs", lambda r: F.struct(r.seed.alias("seed"), r.copies.alias("copies"), r.blocks.alias("blocks"), r.block.alias("block"), r.start.alias("start"),
                                                 r.n.alias("n"), F.substring("bytes", r.start + 1, r.n + LENGTH - 1).alias("data")))
    passages = _with_lists(texts, wanted).select("key", F.explode(cut).alias("_r")).select("key", "_r.*")
    compared = cut_lineage(_compare(passages))
    across = compared.where("window IS NOT NULL")
    again = across.groupBy("window").count().where("count > 1").select("window")
    spans = whole.unionAll(compared.where("window IS NULL").drop("window")).unionAll(across.where("n = 1").join(again, "window").select("key", "start", "n"))
    return spans.groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("spans"))


def remove_repeats(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``kept``, the bytes that
    remain, ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed stretches).
    Null texts are empty; texts under 200 bytes stay whole. Rows repeated with id
    and text are separate texts, so their passages repeat."""
    stretches = cut_lineage(repeated_stretches(docs, block))

    @F.pandas_udf("kept binary, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        out = []
        for data, found in zip(texts, spans):
            marks = np.zeros(len(data) + 1, np.int32)
            for s in found:
                marks[s["start"]] += 1
                marks[s["start"] + s["n"] + LENGTH - 1] -= 1
            gone = np.cumsum(marks[:-1]) > 0
            out.append((np.frombuffer(data, np.uint8)[~gone].tobytes(), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
        return pd.DataFrame(out, columns=["kept", "n_removed", "n_spans"])

    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), F.coalesce("text", F.lit("")).cast("binary").alias("bytes"))
    # Texts that surely have no stretch needn't be moved; the others meet their stretches in one join.
    slots = word_filter(stretches.select(F.col("key").alias("word")))
    maybe = texts.where(listed(slots, F.col("key"))).join(stretches, "key", "left")
    surely = texts.where(~listed(slots, F.col("key"))).withColumn("spans", F.lit(None).cast(stretches.schema["spans"].dataType))
    size, none = F.octet_length("bytes").cast("long").alias("n_bytes"), F.lit(0).cast("long")
    whole = maybe.where("spans IS NULL").select(*surely.columns).unionAll(surely)
    return (maybe.where("spans IS NOT NULL").select("doc_id", size, cut("bytes", "spans").alias("_c")).select("doc_id", "n_bytes", "_c.*")
            .unionByName(whole.select("doc_id", size, F.col("bytes").alias("kept"), none.alias("n_removed"), none.alias("n_spans"))))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated passages take from every document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
