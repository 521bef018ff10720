"""The stability index against plain Python over the same rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from panelprep.operators.drift import bin_limits, stability_index
from tests.conftest import as_rows

SCHEMA = "file string, x double, t string"


def expected(rows, base):
    out = []
    for at, column in ((1, "x"), (2, "t")):
        known = sorted(r[at] for r in base if r[at] is not None)
        limits = [next(v for v in known if 10 * sum(w <= v for w in known) >= i * len(known)) for i in range(1, 10)] if known and at == 1 else []
        place = lambda v: v if v is None or at == 2 else sum(limit < v for limit in limits)
        b = Counter(place(r[at]) for r in base)
        for file in {r[0] for r in rows}:
            mine = [r for r in rows if r[0] == file]
            a, psi = Counter(place(r[at]) for r in mine), 0.0
            for bin_ in a.keys() | b.keys():
                p, q = max(a[bin_] / len(mine), 0.0001), max(b[bin_] / len(base) if base else 0, 0.0001)
                psi += (p - q) * math.log(p / q)
            out.append((file, column, len(mine), sum(r[at] is None for r in mine) / len(mine), psi))
    return out


@pytest.mark.parametrize("distinct", [3, 1000])
def test_against_plain_python(spark, distinct):
    rng = random.Random(distinct)
    row = lambda file, words: (file, rng.choice([None, *[float(rng.randrange(distinct))] * 9]), rng.choice([None, "", *words]))
    base = [row("-", "abc") for _ in range(400)]
    rows = [row(rng.choice(["hot", "hot", "hot", "small"]), "bcd ") for _ in range(300)] + [("one", None, None)]
    got = stability_index(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(base, SCHEMA), "file", ["x"], ["t"])
    assert as_rows(got.select("file", "column_name", "n_rows", "null_share", "psi").collect()) == as_rows(expected(rows, base))


def test_equal_shares_and_empty_tables(spark):
    base = spark.createDataFrame([("-", 1.0, "a"), ("-", 2.0, None), ("-", float("nan"), "b")], SCHEMA)
    same = stability_index(base.union(base), base, "file", ["x"], ["t"]).collect()
    assert [(r.n_rows, r.psi) for r in same] == [(6, 0.0), (6, 0.0)]
    assert stability_index(base.limit(0), base, "file", ["x"], ["t"]).count() == 0
    assert bin_limits(base.limit(0), ["x"]).count() == 0
    rows = [("f", 1.0, "a"), ("f", None, "a")]
    got = stability_index(spark.createDataFrame(rows, SCHEMA), base.limit(0), "file", ["x"], ["t"])
    assert as_rows(got.select("file", "column_name", "n_rows", "null_share", "psi").collect()) == as_rows(expected(rows, []))
