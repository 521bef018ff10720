"""Finds stretches of a text in which the same words come round again and again.

A run has a smallest period q (words q apart are equal), spans at least four periods
and six words, and can't be extended either way. All runs of a text are found by
their periods:

* Periods below 8 are read off directly: words are compared with those q places on,
  and long stretches without a difference are runs.
* Longer periods are found at one scale for each range [L, 2L). A window holds the
  starts of L stretches of 2L words; the one with the smallest hash is its minimizer.
  Inside a run, windows q words apart hold the same stretches, so minimizers repeat at
  distance q, and no equal stretch lies between them, as one is longer than the period.
  Pairs of equal neighbours at a distance in the range are seeds, which are extended word
  by word, so a hash can't make up a run.

Each scale takes time in proportion to the words of the texts long enough for it.
Many texts are searched at once; the borders between them equal nothing.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 6
LEAST_PERIODS = 4
SHORT = 8              # periods below are read off directly
TOGETHER = 400_000     # words of texts searched at once; a longer text is searched alone

find_words = re.compile(r"[^\x20\x09-\x0D]+").findall
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)


def _mixed(a: np.ndarray, b: np.ndarray | int = 0) -> np.ndarray:
    h = a * _ODD[0] + b
    h ^= h >> np.uint64(32)
    h *= _ODD[1]
    h ^= h >> np.uint64(29)
    return h


def _agree(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading values are equal. Looks at ever longer pieces."""
    at, step, n = 0, 64, min(len(a), len(b))
    while at < n:
        differ = np.flatnonzero(a[at:min(at + step, n)] != b[at:min(at + step, n)])
        if len(differ):
            return at + int(differ[0])
        at, step = at + step, 2 * step
    return n


def _is_smallest(words: np.ndarray, start: int, period: int) -> bool:
    """Whether a stretch with this period, twice as long at least, has no smaller one.
    A smaller one would divide it."""
    rest, factor = period, 2
    block = words[start:start + period]
    while rest > 1:
        if factor * factor > rest:
            factor = rest
        if rest % factor:
            factor += 1
            continue
        part = period // factor
        if np.array_equal(block[part:], block[:-part]):
            return False
        while rest % factor == 0:
            rest //= factor
    return True


def _long_enough(length: int | np.ndarray, period: int):
    return length >= max(LEAST_WORDS, LEAST_PERIODS * period)


def _short_periods(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    for period in range(1, min(SHORT, len(words))):
        differ = np.flatnonzero(words[period:] != words[:-period])
        starts = np.concatenate([[0], differ + 1])
        lengths = np.append(differ, len(words) - period) - starts + period
        for i in np.flatnonzero(_long_enough(lengths, period)):
            if _is_smallest(words, starts[i], period):
                yield int(starts[i]), int(lengths[i]), period


def _seeds(hashes: np.ndarray, scale: int) -> Iterator[tuple[int, int]]:
    """Places and distances of equal neighbouring minimizers, by distance and place."""
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    least = hashes & ~places | np.arange(len(hashes), dtype=np.uint64)
    step = 1
    while step < scale:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    chosen = (least & places).astype(np.int64)
    chosen = chosen[np.flatnonzero(np.diff(chosen, prepend=-1))]
    chosen = chosen[np.argsort(hashes[chosen], kind="stable")]
    apart = np.diff(chosen)
    found = np.flatnonzero((hashes[chosen[1:]] == hashes[chosen[:-1]]) & (apart >= scale) & (apart < 2 * scale))
    yield from sorted(zip(apart[found].tolist(), chosen[found].tolist()))


def _long_periods(words: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``sizes`` has the length of each text with its border."""
    place, hashes, span, scale = np.arange(len(words)), _mixed(words.view(np.uint64)), 1, SHORT
    while True:
        fit = sizes > LEAST_PERIODS * scale
        if not fit.any():
            return
        if not fit.all():
            inside = np.repeat(fit, sizes)
            place, hashes, sizes = place[inside], hashes[inside[:len(hashes)]], sizes[fit]
        while span < 2 * scale:
            hashes = _mixed(hashes[:-span], hashes[span:])
            span *= 2
        searched, last = words[place], (0, 0)
        for period, at in _seeds(hashes, scale):
            if last[0] == period and at < last[1]:
                continue  # lies in the run just found
            before = _agree(searched[:at][::-1], searched[:at + period][::-1])
            after = _agree(searched[at:], searched[at + period:])
            last = period, at + after
            if _long_enough(before + after + period, period) and _is_smallest(searched, at, period):
                yield int(place[at - before]), before + after + period, period
        scale *= 2


def find_runs(texts: list[list[str]]) -> list[list[tuple[int, int, int]]]:
    """Start, length and period of the runs in each list of words, in this order."""
    numbers: dict[str, int] = {}
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    words = np.empty(sizes.sum(), np.int64)
    ends = np.cumsum(sizes)
    for text, end, size in zip(texts, ends.tolist(), sizes.tolist()):
        words[end - size:end - 1] = [numbers.setdefault(word, len(numbers)) for word in text]
        words[end - 1] = -end  # a border equals nothing else
    out = [[] for _ in texts]
    for search in (_short_periods(words), _long_periods(words, sizes)):
        for start, length, period in search:
            text = int(np.searchsorted(ends, start, "right"))
            out[text].append((start - int(ends[text] - sizes[text]), length, period))
    for runs in out:
        runs.sort(key=lambda run: (run[0], run[2]))
    return out


def collapse(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    """The words joined by spaces, without those that only repeat a run's first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = compress(words, np.cumsum(change[:-1]) == 0)
    return " ".join(words)


def _search(texts: pd.Series) -> pd.DataFrame:
    rows: list[tuple] = []

    def search(group: list[list[str]]) -> None:
        for words, runs in zip(group, find_runs(group)):
            rows.append((*([run[i] for run in runs] for i in range(3)), collapse(words, runs)))

    group, size = [], 0
    for text in texts:
        words = find_words(text or "")
        if group and size + len(words) > TOGETHER:
            search(group)
            group, size = [], 0
        group.append(words)
        size += len(words)
    search(group)
    return pd.DataFrame(rows, columns=["starts", "lengths", "periods", "collapsed"])


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``runs`` (array of ``start``, ``length`` and ``period`` in words, by
    start and period) and ``collapsed``, the text with each run cut to one period and
    its words joined by single spaces. Columns of these names are replaced.

    Null, empty and blank texts have no runs and collapse to an empty text. Each row is
    judged by itself; memory grows with the longest text, by some 100 bytes a word."""
    search = F.pandas_udf(_search, "starts array<long>, lengths array<long>, periods array<long>, collapsed string")
    runs = F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("length"), F.col("_found.periods").alias("period"))
    return (docs.withColumn("_found", search(F.col(text)))
            .withColumns({"runs": runs.cast("array<struct<start:long,length:long,period:long>>"), "collapsed": F.col("_found.collapsed")})
            .drop("_found"))


def run_digests(docs: DataFrame) -> DataFrame:
    """One row for each of ``docs``: its number of runs, the longest one (the first, if
    several are), and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return with_runs(docs.select("doc_id", "text")).withColumn("_longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.col2")).alias("start"), F.col("_longest.length"), (-F.col("_longest.col3")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.col3")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
