"""Features, a seeded split, the credit score networks and their evaluation.

The stand-in baseline (credit mix predicts the score) gives the metric jobs
a fixed, model-free input; the network jobs fit scaling and categories on
training rows only, train MLlib's multilayer perceptron and write their
predictions and metric reports to the job's output folder.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.text import map_values, nan_to_null
from panelprep.operators import features as ft
from panelprep.operators import metrics as mt
from panelprep.operators import model as ml
from panelprep.operators import trees
from panelprep.operators.relational import head_rows
from panelprep.operators.scorer import Scorer
from panelprep.plans import common as cm
from panelprep.plans.cleaning import clean_full_frame, clean_quick_frame, clean_starter_frame
from panelprep.schema import CLASSES, MIX_BASELINE
from panelprep.session import cut_lineage, publish, run_dir
from panelprep.sources.tables import read_panel

APP_NUMERIC = ["Annual_Income", "Monthly_Inhand_Salary", "Interest_Rate", "Income_to_Salary", "Outstanding_Debt",
               "Monthly_Balance"]
APP_CATEGORICAL = ["Occupation", "Credit_Mix"]
SPLIT_SEED = 42
TEST_SHARE = 0.2

# Stand-in class probabilities (Good, Poor, Standard) of the credit-mix baseline.
BASELINE_PROBABILITIES = {
    "Good": [0.6, 0.2, 0.2],
    "Bad": [0.2, 0.6, 0.2],
    "Standard": [0.2, 0.2, 0.6],
}
# Rows with another credit mix: one vector for an even delay, one otherwise.
OTHER_EVEN_DELAY = [0.4, 0.2, 0.4]
OTHER_ODD_DELAY = [1 / 3, 1 / 3, 1 / 3]


def _vec(values: list[float]):
    return F.array(*[F.lit(float(v)) for v in values])


def baseline_rows(df: DataFrame) -> DataFrame:
    """Rows with a known credit mix, with ``actual`` and ``predicted`` labels."""
    return df.where(F.col("Credit_Mix").isin(list(MIX_BASELINE))).withColumns({
        "actual": F.col("Credit_Score"), "predicted": map_values("Credit_Mix", MIX_BASELINE)})


def baseline_probabilities(df: DataFrame) -> DataFrame:
    """Rows with a known mix and label, with ``label_index`` and stand-in ``probability``."""
    d = df.where(F.col("Credit_Mix").isin(list(MIX_BASELINE)) & F.col("Credit_Score").isin(CLASSES))
    prob = F.when(F.col("Credit_Mix") == "Good", _vec(BASELINE_PROBABILITIES["Good"])) \
        .when(F.col("Credit_Mix") == "Bad", _vec(BASELINE_PROBABILITIES["Bad"])) \
        .otherwise(_vec(BASELINE_PROBABILITIES["Standard"]))
    return ft.encode_label(d, "Credit_Score", CLASSES).withColumn("probability", prob)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three numeric columns standardized by table mean and population deviation."""
    cols = ["Credit_Utilization_Ratio", "Delay_from_due_date", "Total_EMI_per_month"]
    d = read_panel(spark, data_dir).select("row_id", *[nan_to_null(F.col(c)).cast("double").alias(c)
                                                       for c in cols])
    return ft.standard_scale(d, cols)


def one_hot_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation and credit mix as indicator arrays over sorted categories."""
    d = read_panel(spark, data_dir).select("row_id", cm.unplaceholder("Occupation").alias("Occupation"),
                                           cm.unplaceholder("Credit_Mix").alias("Credit_Mix"))
    return ft.one_hot(d, ["Occupation", "Credit_Mix"]).select(
        "row_id", "Occupation_indicators", "Credit_Mix_indicators")


def encode_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score as class index and one-hot vector."""
    d = read_panel(spark, data_dir).select("row_id", "Credit_Score")
    return ft.encode_label(d, "Credit_Score").select("row_id", "label_index", "label_onehot")


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """App-preset feature arrays of the quick-cleaned panel."""
    # Both fits and the features read the cleaned rows.
    d = cut_lineage(clean_quick_frame(read_panel(spark, data_dir)))
    return ft.assemble_features(d, APP_NUMERIC, APP_CATEGORICAL).select("ID", "features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded 80/20 split of the distinct row IDs."""
    ids = read_panel(spark, data_dir).select("ID").distinct()
    return ft.train_test_split(ids, "ID", TEST_SHARE, SPLIT_SEED)


def write_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit-mix baseline predictions for the holdout IDs, written as a CSV folder with
    the header ``ID,Prediction`` and read back from there."""
    panel = read_panel(spark, data_dir)
    predicted = F.coalesce(map_values("Credit_Mix", MIX_BASELINE), F.lit("Good"))
    # Copies of a row agree; where an ID has other versions, the smallest label holds.
    labels = panel.groupBy("ID").agg(F.min(predicted).alias("Prediction"))
    holdout = ft.train_test_split(labels, "ID", TEST_SHARE, SPLIT_SEED).where("is_test").select("ID", "Prediction")
    out = run_dir(spark, "write_predictions")
    holdout.write.option("header", "true").csv(f"{out}/predictions")
    return read_predictions(spark, publish(spark, out, "write_predictions", data_dir))


def decode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in probability vectors turned into labels, first class winning ties."""
    d = read_panel(spark, data_dir).select("row_id", "Credit_Mix", "Delay_from_due_date")
    even = F.coalesce(F.col("Delay_from_due_date") % 2 == 0, F.lit(False))
    prob = F.when(F.col("Credit_Mix") == "Good", _vec(BASELINE_PROBABILITIES["Good"])) \
        .when(F.col("Credit_Mix") == "Bad", _vec(BASELINE_PROBABILITIES["Bad"])) \
        .when(F.col("Credit_Mix") == "Standard", _vec(BASELINE_PROBABILITIES["Standard"])) \
        .when(even, _vec(OTHER_EVEN_DELAY)).otherwise(_vec(OTHER_ODD_DELAY))
    return d.select("row_id", ml.decode_labels(prob, CLASSES).alias("Prediction"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro precision, recall and F1 of the credit-mix baseline."""
    d = baseline_rows(read_panel(spark, data_dir).select("Credit_Mix", "Credit_Score"))
    return mt.macro_metrics(d, "actual", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted counts of the credit-mix baseline."""
    d = baseline_rows(read_panel(spark, data_dir).select("Credit_Mix", "Credit_Score"))
    return mt.confusion_matrix(d, "actual", "predicted")


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean cross-entropy of the baseline's stand-in probabilities."""
    d = baseline_probabilities(read_panel(spark, data_dir).select("Credit_Mix", "Credit_Score"))
    return mt.log_loss(d, "label_index", "probability")


def probability_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE between one-hot labels and the baseline's stand-in probabilities."""
    d = baseline_probabilities(read_panel(spark, data_dir).select("Credit_Mix", "Credit_Score"))
    return mt.probability_rmse(d, "label_index", "probability", len(CLASSES))


def prediction_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First fifteen baseline rows in file order, actual against predicted."""
    d = baseline_rows(read_panel(spark, data_dir).select("row_id", "ID", "Credit_Mix", "Credit_Score"))
    return head_rows(d, [F.col("row_id")], 15).select("position", "ID", "actual", "predicted")


# ---------------------------------------------------------------------------
# Network training and scoring

def usable_rows(df: DataFrame, required: list[str]) -> tuple[DataFrame, int, int]:
    """Distinct rows with every required column non-null, the number of
    distinct rows and the number left out."""
    d = cut_lineage(df.distinct())  # counted here, then split
    ok = F.lit(True)
    for c in required:
        ok = ok & F.col(c).isNotNull()
    counts = d.agg(F.count(F.lit(1)).alias("n"), F.count_if(ok).alias("k")).first()
    return d.where(ok), int(counts["n"]), int(counts["n"] - counts["k"])


def fit_and_score(data: DataFrame, numeric: list[str], categorical: list[str], hidden: list[int],
                  max_iter: int, split_key: str = "ID", by: str | None = None) -> tuple[DataFrame, int]:
    """Split, fit features on training rows, train, and score the test rows.

    Returns test rows with ``ID``, ``Credit_Score``, ``label_index``,
    ``probability`` and ``Prediction``, and the number of features.
    """
    if by:
        d = ft.split_entities(data, by, TEST_SHARE, SPLIT_SEED)
    else:
        d = ft.train_test_split(data, split_key, TEST_SHARE, SPLIT_SEED)
    d = cut_lineage(ft.encode_label(d, "Credit_Score", CLASSES))
    fitted = Scorer.fit(d.where(~F.col("is_test")), "Credit_Score", numeric, categorical, CLASSES, hidden, max_iter)
    return fitted.predict(d.where("is_test")), fitted.n_features


def evaluate(test: DataFrame) -> dict:
    """Accuracy, macro precision, recall, F1, log loss and probability RMSE."""
    m = mt.macro_metrics(test, "Credit_Score", "Prediction").first().asDict()
    m.update(mt.log_loss(test, "label_index", "probability").select("loss").first().asDict())
    m.update(mt.probability_rmse(test, "label_index", "probability", len(CLASSES)).select("rmse").first().asDict())
    return m


def write_scores(spark: SparkSession, out: str, test: DataFrame, report: dict) -> None:
    """Predictions and the report of one run, below the folder ``out``."""
    test.select("ID", "Prediction").write.option("header", "true").csv(f"{out}/predictions")
    write_report(spark, out, report)


def write_report(spark: SparkSession, out: str, report: dict) -> None:
    """One line of JSON in the folder ``report`` below ``out``."""
    spark.createDataFrame([(json.dumps(report, sort_keys=True, default=str),)], "report string") \
        .coalesce(1).write.text(f"{out}/report")


def read_predictions(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema("ID string, Prediction string").option("header", "true").csv(f"{out}/predictions")


def _publish_scores(spark: SparkSession, name: str, source: str, test: DataFrame, report: dict) -> DataFrame:
    out = run_dir(spark, name)
    write_scores(spark, out, test, report)
    return read_predictions(spark, publish(spark, out, name, source))


def score_app(panel: DataFrame, key: list[str] | None = None, order: list[str] | None = None,
              by: str | None = None) -> tuple[DataFrame, dict]:
    """Quick clean, usable rows, split, the app network; test rows and report."""
    q = clean_quick_frame(panel, key, order)
    if by:
        q = q.join(panel.select("ID", by).distinct(), "ID", "left")
    data, n, left_out = usable_rows(q, [*APP_NUMERIC, "Credit_Score"])
    preset = ml.PRESETS["app"]
    test, n_features = fit_and_score(data, APP_NUMERIC, APP_CATEGORICAL, preset["hidden"], preset["max_iter"], by=by)
    test = cut_lineage(test)
    report = {"distinct_rows": n, "left_out_for_nulls": left_out, **evaluate(test),
              "n_features": n_features}
    return test, report


def train_score_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """App network trained on the quick-cleaned panel; holdout predictions."""
    test, report = score_app(read_panel(spark, data_dir))
    return _publish_scores(spark, "train_score_app", data_dir, test, report)


def predict_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout class probabilities of the app network."""
    test, _ = score_app(read_panel(spark, data_dir))
    p = F.col("probability")
    return test.select("ID", p[0].alias("p_good"), p[1].alias("p_poor"), p[2].alias("p_standard"))


def train_score_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """App network with whole customers held out."""
    test, report = score_app(read_panel(spark, data_dir), by="Customer_ID")
    return _publish_scores(spark, "train_score_by_customer", data_dir, test, report)


def train_score_starter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starter network on occupation and credit mix indicators."""
    s = clean_starter_frame(read_panel(spark, data_dir))
    data, n, left_out = usable_rows(s, ["Occupation", "Credit_Mix", "Credit_Score"])
    preset = ml.PRESETS["starter"]
    test, n_features = fit_and_score(data, [], APP_CATEGORICAL, preset["hidden"], preset["max_iter"])
    test = cut_lineage(test)
    report = {"distinct_rows": n, "left_out_for_nulls": left_out, **evaluate(test),
              "n_features": n_features}
    return _publish_scores(spark, "train_score_starter", data_dir, test, report)


def score_trees(panel: DataFrame) -> tuple[DataFrame, dict]:
    """Full clean, split by customer, a random forest; test rows and report. Copies of a
    row count once, and rows that lack features are trained on and predicted as well."""
    cleaned = clean_full_frame(panel).dropDuplicates(["row_id"])
    d = cut_lineage(ft.split_entities(cut_lineage(cleaned), "Customer_ID", TEST_SHARE, SPLIT_SEED))
    features = [c for c in cleaned.columns if c not in ("row_id", "Customer_ID", "Credit_Score")]
    train, test = d.where(~F.col("is_test")), d.where("is_test")
    model = trees.fit_forest(train, "Credit_Score", features, CLASSES)
    scored = cut_lineage(trees.predict_forest(model, test, CLASSES).select("row_id", "Customer_ID", "Credit_Score", "Prediction"))
    table = mt.confusion_matrix(scored, "Credit_Score", "Prediction").collect()  # labels x labels
    report = {"n_features": len(features), **mt.macro_metrics(scored, "Credit_Score", "Prediction").first().asDict(),
              "confusion": [r.asDict() for r in table]}
    return scored, report


def train_score_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest trained on the fully cleaned panel; predictions for customers it never saw."""
    scored, report = score_trees(read_panel(spark, data_dir))
    out = run_dir(spark, "train_score_trees")
    scored.select("row_id", "Customer_ID", "Prediction").write.parquet(f"{out}/predictions")
    write_report(spark, out, report)
    return spark.read.parquet(f"{publish(spark, out, 'train_score_trees', data_dir)}/predictions")
