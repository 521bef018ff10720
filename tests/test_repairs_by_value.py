"""Repairs of small made-up panels against values worked out by hand."""

import random

import pytest

from panelprep.operators import impute as im
from panelprep.operators import masks as mk
from panelprep.operators import profile as pf
from panelprep.operators.ordered import repair_in_order


@pytest.mark.parametrize("partitions", [1, 7])
def test_fills_and_counters_in_one_pass(spark, partitions):
    rng = random.Random(3)
    rows = [(c, i, rng.choice([None, "a", "b"]), rng.choice([None, None, 5, 6, 9]))
            for i, c in enumerate(rng.choice(["big", "big", "x", "y", "z", None]) for _ in range(300))]
    df = spark.createDataFrame(rows, "c string, i int, t string, n int")
    got = {r.i: (r.t, r.n) for r in repair_in_order(df, ["c"], ["i"], ["t"], ["n"], partitions=partitions).collect()}
    for c in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == c]
        low, first = min((n, at) for at, (_, _, _, n) in enumerate(mine) if n is not None)
        for at, (_, i, t, _) in enumerate(mine):
            near = [x[2] for x in mine[at::-1] if x[2]] or [x[2] for x in mine[at:] if x[2]]
            assert got[i] == (near[0] if near else None, low + at - first)


def test_global_backward_fill_crosses_customers(spark):
    df = spark.createDataFrame([("a", 1, None), ("b", 2, "x"), ("a", 3, "y"), ("b", 4, None), ("c", 5, None)], "c string, i int, t string")
    out = im.fill_forward_global_backward(df, ["c"], "i", ["t"])
    assert [r.t for r in out.orderBy("i").collect()] == ["x", "x", "y", "x", None]


def test_modes_and_neighbours(spark):
    df = spark.createDataFrame([("a", 1, "p"), ("a", 2, "p"), ("a", 3, "q"), ("b", 4, None), ("b", 5, "r"), ("b", 6, "s")], "c string, i int, t string")
    texts = lambda **kw: [r.t for r in im.mode_or_neighbour_fill(df, ["c"], ["i"], "t", **kw).orderBy("i").collect()]
    assert texts() == ["p", "p", "p", "r", "r", "s"]
    assert texts(only_nulls=True) == ["p", "p", "q", "r", "r", "s"]


def test_values_and_repeats(spark):
    df = spark.createDataFrame([("a", 0.0), ("b", -0.0), ("b", float("nan")), (None, 1.5)], "t string, x double")
    assert {tuple(r) for r in pf.value_counts(df, ["t"]).collect()} == {("t", "b", 2, 2 / 3, 1), ("t", "a", 1, 1 / 3, 2)}
    assert {tuple(r) for r in pf.column_repeats(df).collect()} == {("t", 1, 2, 1), ("x", 1, 2, 1)}
    assert {tuple(r) for r in pf.pattern_audit(df, {"t": "a+"}).collect()} == {("t", "b")}
