"""Row-level readings and recodings of the raw panel: one output row per
input row, no shuffle (sorts and samples excepted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.arith import ratio_feature
from panelprep.functions.lists import count_from_list, list_items, right_aligned_slots
from panelprep.functions.text import coerce_numeric, map_values, month_number as _month_number
from panelprep.functions.text import parse_duration_months
from panelprep.operators import masks as mk
from panelprep.operators import relational as rel
from panelprep.plans import common as cm
from panelprep.schema import PLACEHOLDERS
from panelprep.sources.tables import read_panel

# Answers of the minimum-payment question and their codes.
MIN_PAYMENT_CODES = {"Yes": 1, "No": 0}
LOAN_PAD = "No Loan"


def strip_underscores_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six numeric text columns without '_', read strictly as numbers."""
    d = read_panel(spark, data_dir)
    ints = ["Age", "Num_of_Loan", "Num_of_Delayed_Payment"]
    dbls = ["Annual_Income", "Outstanding_Debt", "Amount_invested_monthly"]
    return d.select("row_id", *[cm.strict_stripped(c, "int").alias(c) for c in ints],
                    *[cm.strict_stripped(c, "double").alias(c) for c in dbls])


def cast_after_masking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholders to null, then strict casts of the rest."""
    d = read_panel(spark, data_dir)
    inq = F.when(~F.isnan("Num_Credit_Inquiries"), F.col("Num_Credit_Inquiries"))
    return d.select(
        "row_id",
        cm.strict_cast(cm.unplaceholder("Changed_Credit_Limit"), "double", "Changed_Credit_Limit")
        .alias("Changed_Credit_Limit"),
        cm.strict_cast(cm.unplaceholder("Monthly_Balance"), "double", "Monthly_Balance").alias("Monthly_Balance"),
        cm.strict_cast(inq, "int", "Num_Credit_Inquiries").alias("Num_Credit_Inquiries"))


def coerce_numeric_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance and credit limit change as numbers, null where not a number."""
    d = read_panel(spark, data_dir)
    return d.select("row_id", coerce_numeric("Monthly_Balance").alias("Monthly_Balance"),
                    coerce_numeric("Changed_Credit_Limit").alias("Changed_Credit_Limit"))


def map_min_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-payment answers coded Yes = 1, No = 0."""
    d = read_panel(spark, data_dir)
    return d.select("row_id", map_values("Payment_of_Min_Amount", MIN_PAYMENT_CODES).cast("int")
                    .alias("Payment_of_Min_Amount"))


def credit_history_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """'Y Years and M Months' as 12 Y + M."""
    d = read_panel(spark, data_dir)
    return d.select("row_id", parse_duration_months("Credit_History_Age").alias("Credit_History_Months"))


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month names as numbers 1 to 12."""
    d = read_panel(spark, data_dir)
    return d.select("row_id", "Month", _month_number("Month").alias("Month_Number"))


def loan_count_from_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan count recomputed from the loan type list."""
    d = read_panel(spark, data_dir)
    return d.select("row_id", "Type_of_Loan", count_from_list("Type_of_Loan").alias("Num_of_Loan"))


def _max_items(d: DataFrame) -> int:
    w = d.agg(F.max(F.size(list_items(F.coalesce(F.col("Type_of_Loan"), F.lit(LOAN_PAD)))))).first()[0]
    return int(w or 0)


def loan_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan lists as right-aligned slots, last loan in slot 1, padded with 'No Loan'."""
    d = read_panel(spark, data_dir)
    width = _max_items(d)
    slots = right_aligned_slots("Type_of_Loan", width, LOAN_PAD)
    return d.select("row_id", F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("slot"), s.alias("loan")) for i, s in enumerate(slots)])).alias("_s")
    ).select("row_id", "_s.*")


def loan_types_across_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct loan types across all slots, pad included."""
    d = read_panel(spark, data_dir)
    width = _max_items(d)
    slots = right_aligned_slots("Type_of_Loan", width, LOAN_PAD)
    return d.select(F.explode(F.array(*slots)).alias("loan")).distinct()


def income_to_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual income over twelve months of salary."""
    d = read_panel(spark, data_dir)
    return d.select("row_id", ratio_feature(cm.income(), cm.salary()).alias("Income_to_Salary"))


def mask_placeholder_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placeholder strings of six columns to null."""
    d = read_panel(spark, data_dir)
    cols = ["Occupation", "Credit_Mix", "Changed_Credit_Limit", "Payment_of_Min_Amount", "Payment_Behaviour",
            "Monthly_Balance"]
    return mk.mask_placeholders(d.select("row_id", *cols), {c: PLACEHOLDERS[c] for c in cols})


def mask_out_of_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside fixed plausible ranges to null."""
    d = read_panel(spark, data_dir)
    return d.select(
        "row_id", cm.age().alias("Age"),
        mk.range_mask(cm.income(), hi=cm.INCOME_MAX).alias("Annual_Income"),
        mk.range_mask("Num_Credit_Card", hi=cm.CARDS_MAX).alias("Num_Credit_Card"),
        mk.range_mask("Interest_Rate", hi=cm.RATE_MAX).alias("Interest_Rate"),
        cm.bank_accounts().alias("Num_Bank_Accounts"),
        mk.range_mask(cm.stripped("Amount_invested_monthly", "double"), hi=cm.INVESTED_MAX)
        .alias("Amount_invested_monthly"))


def mask_income_without_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual income nulled where there is no monthly salary."""
    d = read_panel(spark, data_dir)
    sal = cm.salary()
    return d.select("row_id", F.when(sal.isNotNull(), cm.income()).alias("Annual_Income"),
                    sal.alias("Monthly_Inhand_Salary"))


def rows_missing_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a monthly salary (null or NaN)."""
    d = read_panel(spark, data_dir)
    return d.where(cm.salary().isNull()).select("row_id", "ID", "Customer_ID", "Month")


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five rows in file order."""
    d = read_panel(spark, data_dir).select("row_id", "ID", "Customer_ID", "Month")
    out = rel.head_rows(d, [F.col("row_id")], 5)
    return out.select("position", "row_id", "ID", "Customer_ID", "Month")


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows numbered in customer, month number, file order."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", "Month")
    order = [F.asc_nulls_last("Customer_ID"), F.asc_nulls_last(_month_number("Month")), F.asc("row_id")]
    return rel.sort_positions(d, order).select("position", "row_id", "Customer_ID", "Month")


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A seeded permutation of all rows, numbered 1 to n."""
    d = read_panel(spark, data_dir).select("row_id", "ID")
    return rel.shuffle_rows(d, ["row_id", "ID"], seed).select("position", "row_id", "ID")


def sample_customers(spark: SparkSession, data_dir: str, n: int = 5, seed: int = 41) -> DataFrame:
    """All rows of n customers chosen by a seeded hash."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", "Month")
    return rel.sample_entities(d, "Customer_ID", n, seed).select("row_id", "Customer_ID", "Month")


ROWS_MISSING_SALARY_SQL = """
SELECT row_id, ID, Customer_ID, Month FROM credit_months
WHERE Monthly_Inhand_Salary IS NULL OR isnan(Monthly_Inhand_Salary)
"""
