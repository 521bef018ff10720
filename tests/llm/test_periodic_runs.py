"""Runs against a search of every start and period."""

import hashlib
import random

import pytest

from panelprep.llm.periodic_runs import find_runs, find_words, run_digests, with_runs
from tests.llm.tables import ODD_TEXTS, documents


def brute(words):
    """All runs by comparing each word with the one a period on."""
    n, found = len(words), {}
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            if words[at] != words[at + q]:
                at += 1
                continue
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            if length >= max(6, 4 * q):
                found.setdefault((at, length), q)  # periods rise, so the first is the smallest
            at = end
    return sorted((s, l, q) for (s, l), q in found.items())


def periodic_text(rng, kinds):
    words = []
    for _ in range(rng.randrange(1, 5)):
        words += [str(rng.randrange(kinds)) for _ in range(rng.randrange(0, 40))]
        block = [str(rng.randrange(kinds)) for _ in range(rng.choice([1, 2, 3, 5, 7, 8, 9, 12, 15, 16, 17, 24, 31, 32, 33, 60]))]
        words += (block * 7)[:rng.randrange(3 * len(block), 7 * len(block))]
    return words


@pytest.mark.parametrize("kinds", [1, 2, 3, 50])
def test_finds_all_runs(kinds):
    rng = random.Random(kinds)
    texts = [periodic_text(rng, kinds) for _ in range(120)] + [[]]
    texts += texts[:20]  # equal texts side by side don't mix
    assert [[(s, l, q) for s, l, q in runs] for runs in find_runs(texts)] == [sorted(brute(t), key=lambda r: (r[0], r[2])) for t in texts]


def test_runs_of_long_texts():
    block = [str(i) for i in range(5000)]
    assert find_runs([["x"] + block * 5 + ["y"], block * 3])[0] == [(1, 25_000, 5000)]
    assert find_runs([["a", "b"] * 300_000]) == [[(0, 600_000, 2)]]


def test_columns_and_digests(spark):
    texts = [*ODD_TEXTS, "go on a  b\na b a b a b a b stop", "z " * 9]
    docs = documents(spark, texts).withColumnRenamed("count", "runs")
    rows = {r.doc_id: r for r in with_runs(docs).collect()}
    assert len(rows) == len(texts) and rows[1].word == "x"
    last = len(texts) - 1
    assert [tuple(r) for r in rows[last - 1].runs] == [(1, 10, 2)]
    assert rows[last - 1].collapsed == "go on a b stop"
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in run_digests(docs).collect():
        words = find_words(texts[r.doc_id] or "")
        runs = brute(words)
        best = min(runs, key=lambda x: (-x[1], x[0], x[2]), default=(None, None, None))
        assert tuple(r)[:5] == (r.doc_id, len(runs), *best)
        assert r.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + l for s, l, q in runs)]
        assert (r.runs_sha256, r.collapsed_sha256) == (sha("".join(f"{s},{l},{q}\n" for s, l, q in runs)), sha(" ".join(kept)))
    assert run_digests(documents(spark, [])).collect() == []
