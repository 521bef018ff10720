"""Saved networks and forests on small made-up rows, and rank correlations."""

from __future__ import annotations

import random

import pandas as pd

from panelprep.operators.profile import spearman_matrix

CLASSES = ["high", "low", "mid"]
SCHEMA = "i int, x double, t string, label string"


def labelled(n: int, seed: int):
    """Rows whose text settles the label, or else their number; either may be missing."""
    rng = random.Random(seed)
    for i in range(n):
        x, t = rng.choice([None, rng.uniform(-9, 9)]), rng.choice([None, "a", "b"])
        label = "mid" if t == "a" else "low" if x is None else "high" if x > 0 else "low"
        yield i, x, t, label


def test_rank_correlation_of_pairs_with_nulls_and_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([None, float("nan"), 1.0, 2.0, 3.0]), float(i % 50), rng.choice([None, rng.random()]), 7.0, None) for i in range(400)]
    cols = ["a", "b", "c", "same", "none"]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols))
    frame = pd.DataFrame(rows, columns=cols, dtype="float64")
    got = {(r.col_a, r.col_b): (r.n, r.rho) for r in spearman_matrix(df, cols).collect()}
    assert len(got) == 25
    for (a, b), (n, rho) in got.items():
        both = pd.DataFrame({"a": frame[a], "b": frame[b]}).dropna().rank()
        assert n == len(both)
        if {"same", "none"} & {a, b}:
            assert rho is None
        else:
            assert abs(rho - both["a"].corr(both["b"])) < 1e-9
    assert {(r.n, r.rho) for r in spearman_matrix(df.limit(0), ["a", "b"]).collect()} == {(0, None)}
