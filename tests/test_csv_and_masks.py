"""CSV round trips and cell masks on small made-up rows."""

import os
import uuid
from pyspark.sql.types import LongType, StringType

from panelprep.operators.masks import mask_cells
from panelprep.plans.cleaning import changed_cells
from panelprep.plans.modeling import write_predictions
from panelprep.schema import PANEL_SCHEMA
from panelprep.session import run_dir, write_output
from panelprep.sources.csv_files import read_csv, write_csv


def test_csv_gives_back_every_text(spark):
    rows = [(1, " x "), (2, ""), (3, None), (4, 'say "a", b'), (5, "back\\slash"), (6, "\ttab"), (7, '"')]
    df = spark.createDataFrame(rows, "id int, x string")
    back = read_csv(spark, write_csv(df, "csv_round_trip", "made up"), df.schema)
    assert sorted(map(tuple, back.collect())) == rows


def test_mask_cells_names_the_key_and_ignores_outer_space(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "row_id int, ID string")
    masks = spark.createDataFrame([(1, "row_id"), (2, "id\t"), (2, "ID"), (3, "other"), (9, "ID")],
                                  "row_id int, column_name string")
    got = {tuple(r) for r in mask_cells(df, masks).collect()}
    assert got == {(None, "a"), (2, None), (3, "c")}


def test_a_rerun_replaces_the_output(spark):
    source = f"/made/up/{uuid.uuid4().hex}"
    place = write_output(spark.range(3), "rerun_test", source)
    spark.range(9).write.parquet(partial := run_dir(spark, "rerun_test"))
    os.remove(f"{partial.removeprefix('file:')}/_SUCCESS")  # as if the writer had been stopped
    assert spark.read.parquet(place).count() == 3
    assert write_output(spark.range(5), "rerun_test", source + "/") == place
    assert sorted(r.id for r in spark.read.parquet(place).collect()) == [0, 1, 2, 3, 4]
    other = write_output(spark.range(1), "rerun_test", source + "/other")
    assert other != place and spark.read.parquet(place).count() == 5


def test_predictions_of_two_inputs_stay_apart(spark, tmp_path):
    rows = [{"row_id": i, "ID": f"a{i}", "Customer_ID": "c", "Month": "May", "Credit_Mix": mix, "Credit_Score": "Good"}
            for i, mix in enumerate(["Good", "Bad", "Standard", "_", None] * 4)]
    for name, part in (("one", rows), ("two", rows[:5])):
        spark.createDataFrame([{**dict.fromkeys(PANEL_SCHEMA.names), **r} for r in part], PANEL_SCHEMA).write.parquet(f"{tmp_path}/{name}/credit_months.parquet")
    labels = {"Good": "Good", "Bad": "Poor", "Standard": "Standard"}
    for _ in range(2):
        got = {name: write_predictions(spark, f"{tmp_path}/{name}") for name in ("one", "two")}
        assert {name: df.count() for name, df in got.items()} == {"one": 4, "two": 1}
        for r in got["one"].collect():
            assert r.Prediction == labels.get(rows[int(r.ID[1:])]["Credit_Mix"], "Good")


def test_changed_cells(spark):
    empty = dict.fromkeys(PANEL_SCHEMA.names)
    first = {**empty, "row_id": 1, "ID": "a", "Customer_ID": "c", "Month": "May", "Annual_Income": "12.50",
             "Occupation": "Nurse", "Credit_Mix": "_", "Interest_Rate": 3, "Monthly_Inhand_Salary": float("nan")}
    second = {**first, "row_id": 2, "ID": "b", "Annual_Income": "12.50_", "Occupation": "_______", "Interest_Rate": 99}
    df = spark.createDataFrame([tuple(r.values()) for r in (first, second, second)], PANEL_SCHEMA)
    assert {tuple(r) for r in changed_cells(df).collect()} == {
        (1, "Credit_Mix", "_", None, None), (2, "Credit_Mix", "_", None, None),
        (2, "Annual_Income", "12.50_", None, 12.5), (2, "Occupation", "_______", "Nurse", None),
        (2, "Interest_Rate", "99", None, 3.0)}
