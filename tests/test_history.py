"""The panel's history against a plain Python one, and a refreshed clean panel
against cleaning everything again."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from panelprep.plans.history import before_and_after, clean_rows, panel_history, refresh_clean, refresh_clean_panel, row_history
from panelprep.sources.tables import read_panel, read_resent
from tests.conftest import as_rows
from tests.test_merge import RESENT_SCHEMA, SCHEMA, row

DAY = [dt.datetime(2024, 1, d) for d in range(1, 6)]


def test_versions_and_their_time_spans(spark):
    nan = float("nan")
    panel = spark.createDataFrame([row(1, "a", "Good", nan), row(1, "a", "Good", nan), row(1, "a", "Good", 5.0), row(2, "b", None)], SCHEMA)
    resent = spark.createDataFrame([
        (*row(1, "a", "Good", nan), DAY[0]),                                          # nothing new
        (*row(1, "a", "Poor"), DAY[1]), (*row(1, "a", "Poor", 2.0), DAY[1]),          # sent together: the greater one
        (*row(1, "a", "Good", nan), DAY[3]), (*row(1, "a", "Good", nan), DAY[3]),     # back to older content
        (*row(9, "z", "Poor"), DAY[2])], RESENT_SCHEMA)
    rows = row_history(panel, resent).collect()
    assert sorted((r.ID, r.version, r.Credit_Score, str(r.Monthly_Inhand_Salary), str(r.valid_from), str(r.valid_to)) for r in rows) == [
        ("a", 1, "Good", "nan", "None", str(DAY[1])), ("a", 2, "Poor", "2.0", str(DAY[1]), str(DAY[3])),
        ("a", 3, "Good", "nan", str(DAY[3]), "None"), ("b", 1, None, "None", "None", "None"), ("z", 1, "Poor", "None", str(DAY[2]), "None")]
    assert row_history(panel.limit(0), resent.limit(0)).count() == 0


def test_latest_versions_are_the_merged_panel(spark, odd_dir):
    latest = panel_history(spark, odd_dir).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    merged = before_and_after(read_panel(spark, odd_dir), read_resent(spark, odd_dir)).select("new.*")
    assert as_rows(latest.collect()) == as_rows(merged.collect())


def test_refreshed_panel_equals_a_new_clean(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        versions = before_and_after(read_panel(spark, folder), read_resent(spark, folder))
        full = clean_rows(versions.select("new.*")).drop("Customer_ID")
        assert as_rows(refresh_clean_panel(spark, folder).collect()) == as_rows(full.collect())


def test_only_touched_customers_are_cleaned_anew(spark):
    panel = spark.createDataFrame([row(1, "a", "Good", 1.0), row(2, "b", "Good", 2.0), row(3, "c", "Good", 3.0), row(4, "d", "Good", 4.0)], SCHEMA)
    panel = panel.withColumn("Customer_ID", F.when(F.col("ID") != "d", F.upper("ID")))
    moved = spark.createDataFrame([(*row(1, "a", "Good", 9.0), DAY[0])], RESENT_SCHEMA).withColumn("Customer_ID", F.lit("B"))
    marked = clean_rows(panel).withColumn("Age", F.lit("kept"))
    rows = refresh_clean(marked, before_and_after(panel, moved)).collect()
    assert sorted((r.ID, r.Age, r.Monthly_Inhand_Salary) for r in rows if r.Age) == [("c", "kept", 3.0), ("d", "kept", 4.0)]
    assert sorted((r.ID, r.Customer_ID, r.Monthly_Inhand_Salary) for r in rows if not r.Age) == [("a", "B", 9.0), ("b", "B", 2.0)]


def test_each_row_moves_once(spark, small_dir):
    panel, resent = read_panel(spark, small_dir), read_resent(spark, small_dir)
    for job in (row_history, before_and_after):
        plan = job(panel, resent)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning(ID") == 1 == plan.count("Exchange ")
