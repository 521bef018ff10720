"""Repairs of single panel columns from each customer's own rows: robust
deviations, outlier masks and fills, plus row-key updates from the mask list
and from late corrected copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.text import coerce_numeric, map_values, nan_to_null, parse_duration_months
from panelprep.operators import groupstats as gs
from panelprep.operators import impute as im
from panelprep.operators import masks as mk
from panelprep.operators import outliers as ol
from panelprep.operators.relational import update_from
from panelprep.plans import common as cm
from panelprep.plans.transforms import MIN_PAYMENT_CODES
from panelprep.schema import PANEL_COLUMNS
from panelprep.session import write_output
from panelprep.sources.tables import read_masks, read_panel, read_resent, read_skewed_panel

KEY = cm.CUSTOMER_KEY

# Score thresholds of the per-customer outlier masks: (threshold, two-sided).
MAD_RULES = {
    "Age": (80.0, False),
    "Num_Bank_Accounts": (2.0, True),
    "Num_Credit_Card": (2.0, True),
    "Total_EMI_per_month": (10000.0, False),
}
EMI_MASK_SCORE = 10000.0
EMI_RESTORE_SCORE = 80.0
INCOME_MAX_REL = 500.0


def median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest rate minus the customer's median rate."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", "Interest_Rate")
    return ol.median_deviation(d, KEY, "Interest_Rate").select("row_id", "Customer_ID", "deviation")


def relative_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income's relative gap from the customer's median income."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", cm.income().alias("Annual_Income"))
    return ol.relative_deviation(d, KEY, "Annual_Income").select("row_id", "Customer_ID", "rel")


def median_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank account count as a per-customer median/MAD score."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", cm.bank_accounts().alias("x"))
    return ol.median_standardize(d, KEY, ["x"]).select("row_id", "Customer_ID", F.col("x_score").alias("score"))


def _mad_inputs(d: DataFrame) -> DataFrame:
    return d.select("row_id", "Customer_ID", cm.age().alias("Age"), cm.bank_accounts().alias("Num_Bank_Accounts"),
                    "Num_Credit_Card", nan_to_null(F.col("Total_EMI_per_month")).alias("Total_EMI_per_month"))


def mask_mad_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer outliers of age, bank accounts, cards and EMI to null."""
    d = _mad_inputs(read_panel(spark, data_dir))
    out = ol.mask_mad_outliers(d, KEY, MAD_RULES)
    return out.select("row_id", *MAD_RULES)


def mask_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed payments and inquiries above the table-wide upper fence, or negative, to null."""
    d = read_panel(spark, data_dir).select(
        "row_id", cm.stripped("Num_of_Delayed_Payment", "int").alias("Num_of_Delayed_Payment"),
        cm.inquiries().alias("Num_Credit_Inquiries"))
    return ol.mask_iqr_outliers(d, ["Num_of_Delayed_Payment", "Num_Credit_Inquiries"], floor=0)


def fill_from_months(panel: DataFrame) -> DataFrame:
    """Occupation, credit mix and inquiries filled from neighbouring months."""
    d = panel.select(
        "row_id", "Customer_ID", cm.month_key().alias(cm.MONTH_KEY),
        cm.unplaceholder("Occupation").alias("Occupation"), cm.unplaceholder("Credit_Mix").alias("Credit_Mix"),
        cm.inquiries().alias("Num_Credit_Inquiries"))
    out = im.fill_forward_backward(d, KEY, cm.MONTH_ORDER, ["Occupation", "Credit_Mix", "Num_Credit_Inquiries"])
    return out.select("row_id", "Customer_ID", "Occupation", "Credit_Mix", "Num_Credit_Inquiries")


def fill_forward_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fill from neighbouring months over the panel."""
    return fill_from_months(read_panel(spark, data_dir))


def fill_forward_backward_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same fill where one customer holds a third of the rows."""
    return fill_from_months(read_skewed_panel(spark, data_dir))


def fill_forward_global_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occupation forward-filled per customer, then back-filled over the whole file."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID",
                                           cm.unplaceholder("Occupation").alias("Occupation"))
    out = im.fill_forward_global_backward(d, KEY, "row_id", ["Occupation"])
    return out.select("row_id", "Customer_ID", "Occupation")


def fill_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or implausible monthly investments take the customer's median."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID",
        mk.range_mask(cm.stripped("Amount_invested_monthly", "double"), hi=cm.INVESTED_MAX)
        .alias("Amount_invested_monthly"))
    return im.fill_group_median(d, KEY, ["Amount_invested_monthly"]).select(
        "row_id", "Customer_ID", "Amount_invested_monthly")


def overwrite_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every interest rate replaced by the customer's median."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", F.col("Interest_Rate").cast("double"))
    return im.overwrite_group_median(d, KEY, ["Interest_Rate"]).select("row_id", "Customer_ID", "Interest_Rate")


def overwrite_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income replaced by the most frequent income among rows of equal salary."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", cm.income().alias("Annual_Income"),
                                           cm.salary().alias("Monthly_Inhand_Salary"))
    out = im.overwrite_group_mode(d, [*KEY, "Monthly_Inhand_Salary"], "Annual_Income")
    return out.select("row_id", "Customer_ID", "Annual_Income")


def fill_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unknown minimum-payment answers take the customer's most frequent answer."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID",
        map_values("Payment_of_Min_Amount", MIN_PAYMENT_CODES).cast("int").alias("code"))
    out = im.fill_group_mode(d, KEY, ["code"], "int")
    answer = map_values("code", {v: k for k, v in MIN_PAYMENT_CODES.items()})
    return out.select("row_id", "Customer_ID", answer.alias("Payment_of_Min_Amount"))


def delayed_payments_masked(d: DataFrame) -> DataFrame:
    """Delayed payments as integers, null below 0 or above the table-wide upper fence."""
    d = d.withColumn("Num_of_Delayed_Payment", cm.stripped("Num_of_Delayed_Payment", "int"))
    return ol.mask_iqr_outliers(d, ["Num_of_Delayed_Payment"], floor=0)


def fill_median_of_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed payments filled with the sole mode, else the median of tied modes."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", "Num_of_Delayed_Payment")
    d = delayed_payments_masked(d)
    return im.fill_median_of_modes(d, KEY, ["Num_of_Delayed_Payment"]).select(
        "row_id", "Customer_ID", "Num_of_Delayed_Payment")


def fill_mean_of_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing credit limit changes take the mean of the customer's modes."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", cm.unplaceholder("Changed_Credit_Limit").try_cast("double")
        .alias("Changed_Credit_Limit"))
    return im.fill_mean_of_modes(d, KEY, ["Changed_Credit_Limit"]).select(
        "row_id", "Customer_ID", "Changed_Credit_Limit")


def mode_or_neighbour_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment behaviour set to a sole mode, else filled from neighbouring months."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", cm.month_key().alias(cm.MONTH_KEY),
        cm.unplaceholder("Payment_Behaviour").alias("Payment_Behaviour"))
    out = im.mode_or_neighbour_fill(d, KEY, cm.MONTH_ORDER, "Payment_Behaviour")
    return out.select("row_id", "Customer_ID", "Payment_Behaviour")


def rebuild_history_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit history age rebuilt as a counter rising one per month."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", cm.month_key().alias(cm.MONTH_KEY),
        parse_duration_months("Credit_History_Age").alias("Credit_History_Months"))
    out = im.rebuild_counter(d, KEY, cm.MONTH_ORDER, "Credit_History_Months")
    return out.select("row_id", "Customer_ID", "Credit_History_Months")


def mask_emi(d: DataFrame, score: str) -> DataFrame:
    """EMI with a median score (in column ``score``) beyond the limit to null; the
    amounts stay in ``_orig``."""
    emi = "Total_EMI_per_month"
    return d.withColumns({"_orig": F.col(emi), emi: F.when(F.col(score) > EMI_MASK_SCORE, F.lit(None)).otherwise(F.col(emi))})


def restore_emi(d: DataFrame, score: str) -> DataFrame:
    """Customers that the masks left without EMI get their not-extreme amounts back."""
    return im.restore_emptied_groups(d, KEY, "Total_EMI_per_month", "_orig", score, EMI_RESTORE_SCORE).drop("_orig", score)


def restore_emptied_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """EMI outliers masked, emptied customers restored."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", nan_to_null(F.col("Total_EMI_per_month")).alias("Total_EMI_per_month"))
    emi = "Total_EMI_per_month"
    d = mask_emi(ol.median_standardize(d, KEY, [emi]), f"{emi}_score")
    return restore_emi(ol.mask_iqr_outliers(d, [emi]), f"{emi}_score").select("row_id", "Customer_ID", emi)


def reconcile_income_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income and salary repaired together per customer."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", cm.month_key().alias(cm.MONTH_KEY),
        cm.income().alias("Annual_Income"), cm.salary().alias("Monthly_Inhand_Salary"))
    out = im.reconcile_pair(d, KEY, cm.MONTH_ORDER, "Annual_Income", "Monthly_Inhand_Salary", INCOME_MAX_REL)
    return out.select("row_id", "Customer_ID", "Annual_Income", "Monthly_Inhand_Salary")


def rows_of_tied_mode_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of customers whose payment behaviour has no single mode."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", cm.unplaceholder("Payment_Behaviour").alias("Payment_Behaviour"))
    modes = gs.mode_summary(d, KEY, ["Payment_Behaviour"]).select("Customer_ID", "n_modes")
    out = d.join(modes, KEY, "left").withColumn("n_modes", F.coalesce("n_modes", F.lit(0)).cast("int"))
    return out.where(F.col("n_modes") != 1).select("row_id", "Customer_ID", "Payment_Behaviour", "n_modes")


def apply_cell_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells named in the manual mask list set to null."""
    return mk.mask_cells(read_panel(spark, data_dir), read_masks(spark, data_dir))


def latest_versions(resent: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """One row per key: the version with the greatest ``sent_at`` (ties to the
    greatest content, deterministically). Map-side partial aggregation keeps
    one candidate per key and partition before the shuffle."""
    best = F.max(F.struct(F.col("sent_at"), *[F.col(c) for c in cols if c != key])).alias("_v")
    return resent.groupBy(key).agg(best).select(key, "_v.*")


def update_salary_from_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary taken from the latest re-sent version of each row, even if null."""
    d = read_panel(spark, data_dir).select("row_id", "ID", "Monthly_Inhand_Salary")
    latest = latest_versions(read_resent(spark, data_dir), "row_id", ["row_id", "Monthly_Inhand_Salary"])
    return update_from(d, latest, "row_id", "Monthly_Inhand_Salary", flag="updated").select(
        "row_id", "ID", "Monthly_Inhand_Salary", "updated")


def merge_resent(panel: DataFrame, resent: DataFrame) -> DataFrame:
    """Panel rows replaced by their latest re-sent version, new IDs inserted,
    one row per ID."""
    cols = [c for c in PANEL_COLUMNS]
    latest = latest_versions(resent, "ID", cols).select(*cols, "sent_at")
    # Copies sharing an ID collapse to the greatest row, so a rerun keeps the
    # same one; partial aggregation keeps one candidate per ID and partition.
    rest = [c for c in cols if c != "ID"]
    base = panel.groupBy("ID").agg(F.max(F.struct(*rest)).alias("_r")).select("ID", "_r.*").select(*cols)
    # Anti-join then union: no full outer join, so each side streams once.
    kept = base.join(latest.select("ID"), "ID", "left_anti").withColumn("sent_at", F.lit(None).cast("timestamp"))
    return kept.select(*cols, "sent_at").unionByName(latest)


def upsert_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel merged with its late corrected copies, written as a table."""
    merged = merge_resent(read_panel(spark, data_dir), read_resent(spark, data_dir))
    return spark.read.parquet(write_output(merged, "upsert_resent_rows", data_dir))
