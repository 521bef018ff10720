"""Scalar repair expressions and metric reports on hand-built rows."""

from __future__ import annotations

import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from panelprep.functions.text import (
    coerce_numeric, map_values, month_number, nan_to_null, parse_duration_months, strip_and_cast,
)


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_strip_and_cast_keeps_sign_and_null(spark):
    df = one_col(spark, ["_12_", "-3_", None, "40"])
    got = [r[0] for r in df.select(strip_and_cast("x", "bigint")).collect()]
    assert got == [12, -3, None, 40]


def test_strip_and_cast_fails_on_text(spark):
    df = one_col(spark, ["12", "abc"])
    with pytest.raises(PySparkException):
        df.select(strip_and_cast("x", "bigint")).collect()


def test_coerce_numeric(spark):
    df = one_col(spark, [" 1.5 ", "\t2e3\n", "-.5", "7_", "", None, "abc", "1.2.3"])
    got = [r[0] for r in df.select(coerce_numeric("x")).collect()]
    assert got == [1.5, 2000.0, -0.5, None, None, None, None, None]


def test_nan_to_null(spark):
    df = one_col(spark, [1.0, float("nan"), None], "double")
    assert [r[0] for r in df.select(nan_to_null("x")).collect()] == [1.0, None, None]


def test_map_values_and_months(spark):
    df = one_col(spark, ["January", "December", "Jan", None])
    got = df.select(month_number("x"), map_values("x", {"January": "first"})).collect()
    assert [tuple(r) for r in got] == [(1, "first"), (12, None), (None, None), (None, None)]


def test_parse_duration_months(spark):
    df = one_col(spark, ["22 Years and 1 Months", "0 Years and 11 Months", "NA", None])
    assert [r[0] for r in df.select(parse_duration_months("x")).collect()] == [265, 11, None, None]


PAIRS = [("a", "a"), ("a", "b"), ("b", "b"), ("c", "a"), ("c", "c"), ("a", "a")]


def brute_macro(pairs):
    labels = sorted({x for p in pairs for x in p})
    ps, rs, fs = [], [], []
    for lab in labels:
        tp = sum(1 for a, p in pairs if a == lab and p == lab)
        npred = sum(1 for _, p in pairs if p == lab)
        sup = sum(1 for a, _ in pairs if a == lab)
        p = tp / npred if npred else 0.0
        r = tp / sup if sup else 0.0
        ps.append(p)
        rs.append(r)
        fs.append(2 * p * r / (p + r) if p + r else 0.0)
    acc = sum(a == p for a, p in pairs) / len(pairs)
    n = len(labels)
    return acc, sum(ps) / n, sum(rs) / n, sum(fs) / n


def test_safe_expressions_stay_in_jvm(spark):
    df = one_col(spark, ["_1_"])
    plan = df.select(strip_and_cast("x", "bigint"), coerce_numeric(F.col("x")))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
