"""Per-entity medians, MADs, modes and the fills built on them, checked
against plain Python over small hand-built rows with nulls, ties and a
dominant entity."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict

import pytest

from panelprep.operators import groupstats as gs
from panelprep.operators import impute


def rows(seed: int = 1):
    rnd = random.Random(seed)
    out = []
    rid = 0
    for cust, n in [("BIG", 120), ("A", 8), ("B", 7), ("C", 1), ("TIE", 4), ("NONE", 3)]:
        for i in range(n):
            rid += 1
            if cust == "NONE":
                v = None
            elif cust == "TIE":
                v = [1.0, 1.0, 5.0, 5.0][i]
            else:
                v = None if rnd.random() < 0.2 else float(rnd.choice([1, 2, 2, 3, 7, 40]))
            out.append((cust, rid, i, v))
    return out


SCHEMA = "cust string, rid long, pos int, v double"


def by_cust(data):
    g = defaultdict(list)
    for c, _, _, v in data:
        if v is not None:
            g[c].append(v)
    return g


def test_median_and_mad(spark):
    data = rows()
    df = spark.createDataFrame(data, SCHEMA)
    got = {r["cust"]: (r["med"], r["mad"], r["nv"], r["constant"])
           for r in gs.median_mad(df, ["cust"], ["v"]).collect()}
    expected = {}
    for c, vals in by_cust(data).items():
        med = statistics.median(vals)
        mad = statistics.median([abs(x - med) for x in vals])
        expected[c] = (med, mad, len(vals), len(set(vals)) == 1)
    assert got == expected
    assert "NONE" not in got


def test_mode_summary(spark):
    data = rows(2)
    df = spark.createDataFrame(data, SCHEMA)
    got = {r["cust"]: (r["n_modes"], r["min_mode"], r["mean_modes"], r["top_n"])
           for r in gs.mode_summary(df, ["cust"], ["v"], "double").collect()}
    expected = {}
    for c, vals in by_cust(data).items():
        cnt = Counter(vals)
        top = max(cnt.values())
        modes = sorted(v for v, n in cnt.items() if n == top)
        expected[c] = (len(modes), modes[0], sum(modes) / len(modes), top)
    assert got == expected
    assert got["TIE"] == (2, 1.0, 3.0, 2)


def test_fill_group_median_only_fills_nulls(spark):
    data = rows(3)
    df = spark.createDataFrame(data, SCHEMA)
    out = {r["rid"]: r["v"] for r in impute.fill_group_median(df, ["cust"], ["v"]).collect()}
    meds = {c: statistics.median(v) for c, v in by_cust(data).items()}
    for c, rid, _, v in data:
        assert out[rid] == (v if v is not None else meds.get(c))


def test_fill_group_mode_takes_smallest_mode(spark):
    data = rows(4)
    df = spark.createDataFrame(data, SCHEMA)
    out = {r["rid"]: r["v"] for r in impute.fill_group_mode(df, ["cust"], ["v"], "double").collect()}
    for c, rid, _, v in data:
        vals = by_cust(data).get(c)
        if v is not None:
            assert out[rid] == v
        elif not vals:
            assert out[rid] is None
        else:
            cnt = Counter(vals)
            top = max(cnt.values())
            assert out[rid] == min(x for x, n in cnt.items() if n == top)


def test_rebuild_counter(spark):
    data = [("A", 1, 1, 5.0), ("A", 2, 2, None), ("A", 3, 3, 9.0), ("A", 4, 4, 4.0),
            ("B", 5, 1, None), ("B", 6, 2, None), ("C", 7, 1, 3.0), ("C", 8, 2, 3.0)]
    df = spark.createDataFrame(data, SCHEMA)
    out = {r["rid"]: r["v"] for r in impute.rebuild_counter(df, ["cust"], ["pos"], "v").collect()}
    # A: smallest 4.0 sits at position 4, so positions 1..4 give 1..4.
    assert out == {1: 1.0, 2: 2.0, 3: 3.0, 4: 4.0, 5: None, 6: None, 7: 3.0, 8: 4.0}


def test_fill_from_modes_equals_separate_fills(spark):
    data = [(c, rid, p, v, (None if v is None else v * 2 + 0.5), (None if v is None else int(v) % 3))
            for c, rid, p, v in rows(6)]
    df = spark.createDataFrame(data, "cust string, rid long, pos int, a double, b double, c int")
    combined = impute.fill_from_modes(df, ["cust"], {"a": "median_trunc", "b": "mean", "c": "min"})
    separate = impute.fill_median_of_modes(df, ["cust"], ["a"])
    separate = impute.fill_mean_of_modes(separate, ["cust"], ["b"])
    separate = impute.fill_group_mode(separate, ["cust"], ["c"], "int")
    cols = df.columns
    assert sorted(combined.select(*cols).collect()) == sorted(separate.select(*cols).collect())
    assert combined.schema == df.schema
