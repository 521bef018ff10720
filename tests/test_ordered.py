"""Ordered scans give the same answer in one piece and in many, where a large
entity spans several, checked against a pandas brute force."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from panelprep.operators.ordered import (
    PIECE, fill_forward_backward, global_position, in_pieces, previous_values, running_position, weighted_quantiles,
)


def panel_rows(seed: int = 7):
    """One hot customer with a third of the rows, many small ones, nulls,
    a customer without any value and repeated order values."""
    rnd = random.Random(seed)
    rows = []
    rid = 0
    for month in range(1, 4):
        for t in range(40):
            rid += 1
            v = None if rnd.random() < 0.6 else float(rnd.randint(0, 9))
            rows.append(("HOT", month, rid, v))
    for c in range(30):
        for month in (1, 2, 2, 3):
            rid += 1
            v = None if rnd.random() < 0.5 else float(rnd.randint(0, 9))
            rows.append((f"C{c}", month, rid, v))
    for month in (1, 2):
        rid += 1
        rows.append(("EMPTY", month, rid, None))
    rows.append((None, 1, rid + 1, 3.0))
    return rows


COLUMNS = ["cust", "month", "rid", "v"]


def brute_fill(rows, backward):
    pdf = pd.DataFrame(rows, columns=COLUMNS).sort_values(["month", "rid"])
    g = pdf.groupby("cust", dropna=False)["v"]
    filled = g.ffill()
    if backward:
        filled = filled.fillna(pdf.assign(f=filled).groupby("cust", dropna=False)["f"].bfill())
    pdf["v"] = filled
    return {r.rid: (None if pd.isna(r.v) else r.v) for r in pdf.itertuples()}


@pytest.mark.parametrize("backward", [True, False])
@pytest.mark.parametrize("partitions", [1, 9, None])
def test_fill_forward_backward(spark, backward, partitions):
    rows = panel_rows()
    df = spark.createDataFrame(rows, "cust string, month int, rid long, v double")
    out = fill_forward_backward(df, ["cust"], ["month", "rid"], ["v"], backward=backward, partitions=partitions)
    got = {r["rid"]: r["v"] for r in out.collect()}
    assert got == brute_fill(rows, backward)
    assert out.columns == df.columns


@pytest.mark.parametrize("partitions", [1, 9, None])
def test_previous_values(spark, partitions):
    rows = panel_rows(11)
    df = spark.createDataFrame(rows, "cust string, month int, rid long, v double")
    out = previous_values(df, ["cust"], ["month", "rid"], ["v"], partitions=partitions)
    pdf = pd.DataFrame(rows, columns=COLUMNS).sort_values(["month", "rid"])
    pdf["prev"] = pdf.groupby("cust", dropna=False)["v"].shift(1)
    expected = {r.rid: (None if pd.isna(r.prev) else r.prev) for r in pdf.itertuples()}
    assert {r["rid"]: r["v_prev"] for r in out.collect()} == expected


@pytest.mark.parametrize("partitions", [1, 9, None])
def test_running_position(spark, partitions):
    rows = panel_rows(3)
    df = spark.createDataFrame(rows, "cust string, month int, rid long, v double")
    out = running_position(df, ["cust"], ["month", "rid"], "pos", partitions=partitions)
    pdf = pd.DataFrame(rows, columns=COLUMNS).sort_values(["month", "rid"])
    pdf["pos"] = pdf.groupby("cust", dropna=False).cumcount() + 1
    assert {r["rid"]: r["pos"] for r in out.collect()} == dict(zip(pdf.rid, pdf.pos))


def test_large_and_null_entities_span_pieces(spark):
    rows = panel_rows() + [(None, 1, 10_000 + i, None if i % 3 else float(i)) for i in range(90)]
    df = spark.createDataFrame(rows, "cust string, month int, rid long, v double")
    spans = in_pieces(df, ["cust"], ["month", "rid"], 9).groupBy("cust").agg({PIECE: "approx_count_distinct"})
    spans = dict(spans.collect())
    assert spans["HOT"] > 1 and spans[None] > 1
    out = fill_forward_backward(df, ["cust"], ["month", "rid"], ["v"], partitions=9)
    assert {r["rid"]: r["v"] for r in out.collect()} == brute_fill(rows, True)


def test_an_entity_stays_split_after_a_join_on_its_key(spark):
    df = spark.createDataFrame(panel_rows(), "cust string, month int, rid long, v double")
    d = in_pieces(df, ["cust"], ["month", "rid"], 9)
    joined = d.join(d.groupBy("cust").count().hint("shuffle_hash"), "cust")
    plan = fill_forward_backward(joined, ["cust"], ["month", "rid"], ["v"])._jdf.queryExecution().executedPlan().toString()
    scan = plan[plan.index("Window"):]  # the plan prints from the result down to the tables
    assert scan.index(f"hashpartitioning({PIECE}") < scan.index("ShuffledHashJoin")


def test_weighted_quantiles(spark):
    import numpy as np
    rnd = random.Random(5)
    rows = [(g, float(v), rnd.randint(1, 4)) for g, n in (("a", 60), ("b", 1), ("c", 2)) for v in rnd.sample(range(1000), n)]
    df = spark.createDataFrame(rows, "g string, v double, w int")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r["q"] for r in weighted_quantiles(df, ["g"], "v", "w", probs).collect()}
    for g in "abc":
        values = np.repeat(*map(np.array, zip(*[(v, w) for h, v, w in rows if h == g])))
        assert got[g] == pytest.approx(np.quantile(values, probs).tolist())


def test_global_position_is_a_total_order(spark):
    rows = panel_rows(5)
    df = spark.createDataFrame(rows, "cust string, month int, rid long, v double")
    out = global_position(df, ["month", "rid"], "position", partitions=5)
    got = sorted((r["position"], r["month"], r["rid"]) for r in out.collect())
    expected = sorted((m, r) for _, m, r, _ in rows)
    assert [p for p, _, _ in got] == list(range(1, len(rows) + 1))
    assert [(m, r) for _, m, r in got] == expected
