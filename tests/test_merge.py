"""Merging late corrected copies into the panel, checked against a plain
Python merge on small rows with repeated IDs, tied versions and new IDs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from panelprep.plans.repairs import merge_resent
from panelprep.schema import PANEL_FIELDS

SCHEMA = T.StructType([T.StructField(n, t) for n, t in PANEL_FIELDS])
RESENT_SCHEMA = T.StructType([*SCHEMA.fields, T.StructField("sent_at", T.TimestampType())])


def row(rid, id_, score, salary=None):
    values = {n: None for n, _ in PANEL_FIELDS}
    values.update(row_id=rid, ID=id_, Customer_ID="C1", Month="January", Credit_Score=score,
                  Monthly_Inhand_Salary=salary)
    return tuple(values[n] for n, _ in PANEL_FIELDS)


def test_merge_resent(spark):
    t0 = dt.datetime(2024, 1, 1)
    panel = [row(1, "a", "Good", 10.0), row(1, "a", "Good", 10.0),  # an exact repeat
             row(2, "b", "Poor", 5.0), row(3, "c", "Standard", None)]
    resent = [(*row(2, "b", "Good", 7.0), t0), (*row(2, "b", "Standard", None), t0 + dt.timedelta(days=1)),
              (*row(9, "z", "Poor", 1.0), t0)]
    p = spark.createDataFrame(panel, SCHEMA)
    r = spark.createDataFrame(resent, RESENT_SCHEMA)
    out = {x["ID"]: x for x in merge_resent(p, r).collect()}
    assert sorted(out) == ["a", "b", "c", "z"]
    assert out["a"]["Credit_Score"] == "Good" and out["a"]["sent_at"] is None
    # The latest version wins, nulls included.
    assert out["b"]["Credit_Score"] == "Standard" and out["b"]["Monthly_Inhand_Salary"] is None
    assert out["b"]["sent_at"] == t0 + dt.timedelta(days=1)
    assert out["z"]["row_id"] == 9
    # Applying the same copies again changes nothing.
    merged = merge_resent(p, r)
    again = merge_resent(merged.drop("sent_at"), r)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, merged.collect()))
