"""Figures by credit class against counts over the same rows in plain Python."""

from __future__ import annotations

from panelprep.plans.cleaning import clean_full_frame, clean_full_profile, profile_by_class
from panelprep.sources.tables import read_panel
from tests.conftest import as_rows

NAN = float("nan")


def test_small_rows(spark):
    raw = spark.createDataFrame([("Good", "1_", NAN), ("Good", "1", 2.0), (None, None, 2.0)], "Credit_Score string, a string, b double")
    cleaned = spark.createDataFrame([("Good", 1, NAN, "x"), ("Good", 1, 2.0, None), (None, None, 2.0000000001, "y")],
                                    "Credit_Score string, a int, b double, slot string")
    rows = profile_by_class(cleaned, raw).collect()
    assert as_rows(rows) == as_rows([
        ("Good", "a", 2, 0, 1, 1.0, 1.0, 0, 2), ("Good", "b", 2, 1, 1, 2.0, 2.0, 1, 1), ("Good", "slot", 2, 1, 1, None, None, None, None),
        (None, "a", 1, 1, 0, None, None, 1, 0), (None, "b", 1, 0, 1, 2.0, 2.0, 0, 1), (None, "slot", 1, 0, 1, None, None, None, None)])
    assert profile_by_class(cleaned.limit(0), raw.limit(0)).count() == 0


def test_cleaned_panel(spark, odd_dir):
    panel = read_panel(spark, odd_dir)
    cleaned, stored = clean_full_frame(panel).drop("row_id").collect(), panel.collect()
    missing = lambda v: v is None or v != v
    plain = lambda v: round(v, 6) if isinstance(v, float) else v

    def figures(rows, column):
        values = [plain(r[column]) for r in rows if not missing(r[column])]
        return len(rows) - len(values), len(set(values)), values

    expected = []
    for score in {r.Credit_Score for r in cleaned}:
        new, old = ([r for r in rows if r.Credit_Score == score] for rows in (cleaned, stored))
        for column in cleaned[0].__fields__:
            if column != "Credit_Score":
                nulls, distinct, values = figures(new, column)
                ends = (float(min(values)), float(max(values))) if values and not isinstance(values[0], str) else (None, None)
                expected.append((score, column, len(new), nulls, distinct, *ends, *(figures(old, column)[:2] if column in old[0] else (None, None))))
    assert as_rows(clean_full_profile(spark, odd_dir).collect()) == as_rows(expected)
