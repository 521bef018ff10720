"""Distinct values and repeated rows of tables with many columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from panelprep.operators.profile import distinct_count, duplicate_count


def test_columns_are_counted_one_at_a_time(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 1.0, None), ("A", nan, None), ("a", 1.0, None), (None, 0.0, None)], "t string, x double, n int")
    counted = distinct_count(df)
    assert {r.column_name: r.n_distinct for r in counted.collect()} == {"t": 2, "x": 2, "n": 0}
    # Rows repeated for each column would fill the memory of a task.
    assert "Expand" not in counted._jdf.queryExecution().executedPlan().toString()


def test_rows_are_compared_by_value_and_passed_on_as_digests(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [("a", None, 0.0, 1), ("a", None, -0.0, 1), ("a", "", 0.0, 1), (None, "a", 0.0, 1), ("b", "c", nan, 2), ("b", "c", nan, 2),
         ('b","u":"c', None, nan, 2), ("b", "c", None, 2)], "t string, u string, x double, at long")
    df = df.withColumn("at", F.timestamp_micros("at"))
    counted = duplicate_count(df)
    assert counted.first().asDict() == {"n_rows": 8, "n_distinct": 6, "n_duplicates": 2}
    later = df.limit(1).unionByName(df.limit(1).withColumn("at", F.timestamp_micros(F.lit(2))))
    assert duplicate_count(later).first().n_distinct == 2
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(_row" in plan
