"""Profiles and audits of the raw panel: what the columns hold and where
the dirt is, before anything is repaired."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.functions.text import nan_to_null
from panelprep.operators import groupstats as gs
from panelprep.operators import profile as pf
from panelprep.operators.relational import smallest_distinct as _smallest_distinct
from panelprep.plans import common as cm
from panelprep.schema import PANEL_COLUMNS
from panelprep.sources.tables import read_panel

NUMERIC_COLUMNS = [
    "Monthly_Inhand_Salary", "Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate",
    "Delay_from_due_date", "Num_Credit_Inquiries", "Credit_Utilization_Ratio", "Total_EMI_per_month",
]
CATEGORY_COLUMNS = ["Month", "Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour",
                    "Credit_Score"]
NUMERIC_TEXT_COLUMNS = ["Age", "Num_of_Loan", "Num_of_Delayed_Payment", "Annual_Income", "Outstanding_Debt",
                        "Amount_invested_monthly"]

# Plain decimal numbers: optional digits and a point, then digits; signs as noted.
UNSIGNED_DECIMAL = r"[0-9]*\.?[0-9]+"
MONEY_PATTERNS = {
    "Annual_Income": UNSIGNED_DECIMAL,
    "Outstanding_Debt": UNSIGNED_DECIMAL,
    "Amount_invested_monthly": UNSIGNED_DECIMAL,
    "Changed_Credit_Limit": r"[+-]?" + UNSIGNED_DECIMAL,
    "Monthly_Balance": r"[+-]*" + UNSIGNED_DECIMAL,
}


def fenced_columns(df: DataFrame) -> DataFrame:
    """The three columns the full clean fences, as numbers."""
    return df.select(cm.stripped("Num_of_Delayed_Payment", "int").alias("Num_of_Delayed_Payment"),
                     cm.inquiries().alias("Num_Credit_Inquiries"),
                     nan_to_null(F.col("Total_EMI_per_month")).alias("Total_EMI_per_month"))


FENCED = ["Num_of_Delayed_Payment", "Num_Credit_Inquiries", "Total_EMI_per_month"]


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count, column count, and each column's type and non-null count."""
    return pf.table_profile(read_panel(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls per column (NaN counts as null; placeholders do not)."""
    return pf.null_counts(read_panel(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of the numeric columns."""
    return pf.describe_numeric(read_panel(spark, data_dir), NUMERIC_COLUMNS)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count and most frequent value of the category columns."""
    return pf.describe_categorical(read_panel(spark, data_dir), CATEGORY_COLUMNS)


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values (null included) of four category columns."""
    return pf.distinct_values(read_panel(spark, data_dir),
                              ["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"])


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct non-null values per column."""
    return pf.distinct_count(read_panel(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency, share and rank of each category value."""
    return pf.value_counts(read_panel(spark, data_dir),
                           ["Month", "Occupation", "Credit_Mix", "Payment_Behaviour", "Credit_Score"])


def non_digit_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts of numeric-looking columns that are not plain digit strings."""
    return pf.non_digit_values(read_panel(spark, data_dir), NUMERIC_TEXT_COLUMNS)


def pattern_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Money and count texts that fail a plain decimal pattern."""
    return pf.pattern_audit(read_panel(spark, data_dir), MONEY_PATTERNS)


def contains_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose customer ID does or does not contain 'CUS_0x'."""
    return pf.contains_audit(read_panel(spark, data_dir), "Customer_ID", "CUS_0x")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows and exact repeats over all columns."""
    return pf.duplicate_count(read_panel(spark, data_dir))


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and 1.5 IQR fences of the fenced columns."""
    return pf.iqr_fences(fenced_columns(read_panel(spark, data_dir)), FENCED)


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from quantile sketches: one pass, no value histogram."""
    return pf.iqr_fences(fenced_columns(read_panel(spark, data_dir)), FENCED, approx=True)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty equal-width bins of utilization ratio and salary."""
    return pf.histogram(read_panel(spark, data_dir), ["Credit_Utilization_Ratio", "Monthly_Inhand_Salary"], 20)


def boxplot_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of four columns."""
    return pf.boxplot_stats(read_panel(spark, data_dir), [
        "Credit_Utilization_Ratio", "Total_EMI_per_month", "Monthly_Inhand_Salary", "Num_Credit_Inquiries"])


def pair_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-by-ten bin counts for each pair of three columns."""
    return pf.pair_density(read_panel(spark, data_dir),
                           ["Credit_Utilization_Ratio", "Monthly_Inhand_Salary", "Delay_from_due_date"], 10)


def smallest_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten smallest distinct values of three count columns."""
    d = read_panel(spark, data_dir)
    out = _smallest_distinct(d, ["Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate"], 10)
    return out.select("column_name", "rank", F.col("value").cast("bigint"))


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlations of the starter-cleaned numeric columns."""
    from panelprep.plans.cleaning import clean_starter_frame
    cols = ["Age", "Annual_Income", "Monthly_Inhand_Salary", "Num_Credit_Card", "Interest_Rate",
            "Credit_Utilization_Ratio"]
    return pf.spearman_matrix(clean_starter_frame(read_panel(spark, data_dir)), cols)


def months_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct month names per customer."""
    d = read_panel(spark, data_dir)
    return d.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("n_rows"),
                                        F.count_distinct("Month").alias("n_months"))


def observed_values_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed salary and delayed-payment values per customer."""
    d = read_panel(spark, data_dir)
    agg = d.groupBy("Customer_ID").agg(F.count(cm.salary()).alias("s"),
                                       F.count("Num_of_Delayed_Payment").alias("p"))
    return agg.select("Customer_ID", F.explode(F.array(
        F.struct(F.lit("Monthly_Inhand_Salary").alias("column_name"), F.col("s").alias("n_observed")),
        F.struct(F.lit("Num_of_Delayed_Payment").alias("column_name"), F.col("p").alias("n_observed")),
    )).alias("_o")).select("Customer_ID", "_o.*")


def attribute_stability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by number of distinct values of attributes that should not change."""
    d = read_panel(spark, data_dir)
    cols = {
        "Month": F.col("Month"),
        "Occupation": cm.unplaceholder("Occupation"),
        "Credit_Mix": cm.unplaceholder("Credit_Mix"),
        "Payment_of_Min_Amount": cm.unplaceholder("Payment_of_Min_Amount"),
        "Outstanding_Debt": cm.stripped("Outstanding_Debt", "double"),
    }
    per = d.groupBy("Customer_ID").agg(*[F.count_distinct(v).alias(c) for c, v in cols.items()])
    long = per.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_values")) for c in cols])).alias("_s")
    ).select("_s.*")
    return long.groupBy("column_name", "n_values").agg(F.count(F.lit(1)).alias("n_customers"))


def _mode_inputs(d: DataFrame) -> DataFrame:
    return d.select("Customer_ID", *[cm.unplaceholder(c).alias(c)
                                     for c in ["Occupation", "Credit_Mix", "Payment_Behaviour"]])


MODE_COLUMNS = ["Occupation", "Credit_Mix", "Payment_Behaviour"]


def _per_customer_column(d: DataFrame, cols: list[str]) -> DataFrame:
    # One row per customer and column name: a fixed, small fan-out per customer.
    return d.select("Customer_ID").distinct().select(
        "Customer_ID", F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))


def mode_count_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many values tie for most frequent, per customer and column."""
    d = _mode_inputs(read_panel(spark, data_dir))
    modes = gs.mode_summary(d, cm.CUSTOMER_KEY, MODE_COLUMNS)
    base = _per_customer_column(d, MODE_COLUMNS)
    return base.join(modes, ["Customer_ID", gs.COL], "left").select(
        "Customer_ID", "column_name", F.coalesce("n_modes", F.lit(0)).cast("int").alias("n_modes"))


def min_mode_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent value per customer and column, ties to the smallest."""
    d = _mode_inputs(read_panel(spark, data_dir))
    modes = gs.mode_summary(d, cm.CUSTOMER_KEY, MODE_COLUMNS)
    base = _per_customer_column(d, MODE_COLUMNS)
    return base.join(modes, ["Customer_ID", gs.COL], "left").select(
        "Customer_ID", "column_name", F.col("min_mode").alias("mode"))


def mode_dominance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose customer's delayed-payment mode covers over half its values."""
    d = read_panel(spark, data_dir).select(
        "Customer_ID", cm.stripped("Num_of_Delayed_Payment", "int").alias("v"))
    modes = gs.mode_summary(d, cm.CUSTOMER_KEY, ["v"], "int").select(
        "Customer_ID", (F.col("top_n") / F.col("nv")).alias("ratio"))
    rows = d.groupBy("Customer_ID").agg(F.count(F.lit(1)).alias("n"))
    per = rows.join(modes, "Customer_ID", "left")
    above = F.coalesce(F.col("ratio") > 0.5, F.lit(False))
    return per.agg(F.lit(0.5).alias("threshold"),
                   F.try_divide(F.sum(F.when(above, F.col("n")).otherwise(0)), F.sum("n")).cast("double").alias("share"),
                   F.count_if(above).alias("n_customers_above"))


def max_group_mad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest per-customer MAD of age, bank accounts, cards and EMI."""
    from panelprep.operators.outliers import max_group_mad as _max_mad
    d = read_panel(spark, data_dir).select(
        "Customer_ID", cm.age().alias("Age"), cm.bank_accounts().alias("Num_Bank_Accounts"),
        "Num_Credit_Card", nan_to_null(F.col("Total_EMI_per_month")).alias("Total_EMI_per_month"))
    return _max_mad(d, cm.CUSTOMER_KEY, ["Age", "Num_Bank_Accounts", "Num_Credit_Card", "Total_EMI_per_month"])


def class_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean income and mean income-to-salary ratio per credit class."""
    from panelprep.functions.arith import ratio_feature
    from panelprep.operators.ordered import fill_forward_backward
    from panelprep.operators.masks import range_mask
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", "Credit_Score",
        range_mask(cm.income(), hi=cm.INCOME_MAX).alias("Annual_Income"), cm.salary().alias("Monthly_Inhand_Salary"))
    d = fill_forward_backward(d, cm.CUSTOMER_KEY, cm.FILE_ORDER, ["Annual_Income", "Monthly_Inhand_Salary"])
    d = d.withColumn("ratio", ratio_feature("Annual_Income", "Monthly_Inhand_Salary"))
    return d.groupBy("Credit_Score").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.avg("Annual_Income").alias("mean_income"),
                                         F.avg("ratio").alias("mean_income_to_salary"))


# Reference SQL (DuckDB, tables as views under their names) stating what
# some of the profiles return; the tests compare the jobs with it.

def _long_sql(cols: list[str], source: str = "credit_months", cast: str | None = None) -> str:
    """Rows ``(column_name, value)`` of the given columns, nulls kept."""
    def v(c):
        return f"{c}::{cast}" if cast else c
    return "\nUNION ALL\n".join(f"SELECT '{c}' AS column_name, {v(c)} AS value FROM {source}" for c in cols)


# The panel with NaN read as null in its double columns.
_NAN_AS_NULL = """
SELECT * REPLACE (
  CASE WHEN isnan(Monthly_Inhand_Salary) THEN NULL ELSE Monthly_Inhand_Salary END AS Monthly_Inhand_Salary,
  CASE WHEN isnan(Num_Credit_Inquiries) THEN NULL ELSE Num_Credit_Inquiries END AS Num_Credit_Inquiries,
  CASE WHEN isnan(Credit_Utilization_Ratio) THEN NULL ELSE Credit_Utilization_Ratio END AS Credit_Utilization_Ratio,
  CASE WHEN isnan(Total_EMI_per_month) THEN NULL ELSE Total_EMI_per_month END AS Total_EMI_per_month)
FROM credit_months
"""

NULL_COUNTS_SQL = f"""
WITH p AS ({_NAN_AS_NULL})
SELECT column_name, count(*) FILTER (WHERE value IS NULL) AS nulls
FROM ({_long_sql(PANEL_COLUMNS, "p", "VARCHAR")})
GROUP BY column_name
"""

DUPLICATE_COUNT_SQL = """
SELECT count(*) AS n_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_months)) AS n_distinct,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM credit_months)) AS n_duplicates
FROM credit_months
"""

CONTAINS_AUDIT_SQL = """
SELECT contains(Customer_ID, 'CUS_0x') AS "contains", count(*) AS n_rows
FROM credit_months GROUP BY 1
"""

MONTHS_PER_CUSTOMER_SQL = """
SELECT Customer_ID, count(*) AS n_rows, count(DISTINCT Month) AS n_months
FROM credit_months GROUP BY Customer_ID
"""

OBSERVED_VALUES_PER_CUSTOMER_SQL = """
SELECT Customer_ID, 'Monthly_Inhand_Salary' AS column_name,
       count(*) FILTER (WHERE Monthly_Inhand_Salary IS NOT NULL AND NOT isnan(Monthly_Inhand_Salary)) AS n_observed
FROM credit_months GROUP BY Customer_ID
UNION ALL
SELECT Customer_ID, 'Num_of_Delayed_Payment', count(Num_of_Delayed_Payment)
FROM credit_months GROUP BY Customer_ID
"""

VALUE_COUNTS_SQL = """
WITH v AS (
  SELECT column_name, value, count(*) AS n FROM (
    UNPIVOT (SELECT Month, Occupation, Credit_Mix, Payment_Behaviour, Credit_Score FROM credit_months)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY ALL)
SELECT column_name, value, n, n / sum(n) OVER (PARTITION BY column_name) AS share,
       row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C")::INTEGER AS rank
FROM v
"""

DESCRIBE_CATEGORICAL_SQL = """
WITH v AS (
  SELECT column_name, value, count(*) AS n FROM (
    UNPIVOT (SELECT Month, Occupation, Credit_Mix, Payment_of_Min_Amount, Payment_Behaviour, Credit_Score
             FROM credit_months)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value COLLATE "C") AS rk FROM v)
SELECT column_name, sum(n)::BIGINT AS count, count(*) AS n_distinct,
       max(value) FILTER (WHERE rk = 1) AS top, max(n) FILTER (WHERE rk = 1) AS freq
FROM r GROUP BY column_name
"""

NON_DIGIT_VALUES_SQL = """
SELECT DISTINCT column_name, value FROM (
  UNPIVOT (SELECT Age, Num_of_Loan, Num_of_Delayed_Payment, Annual_Income, Outstanding_Debt, Amount_invested_monthly
           FROM credit_months)
  ON COLUMNS(*) INTO NAME column_name VALUE value)
WHERE NOT regexp_full_match(value, '[0-9]+')
"""

DISTINCT_VALUES_SQL = f"""
SELECT DISTINCT column_name, value FROM (
  {_long_sql(["Occupation", "Credit_Mix", "Payment_of_Min_Amount", "Payment_Behaviour"])})
"""

SMALLEST_DISTINCT_SQL = f"""
WITH d AS (
  SELECT DISTINCT column_name, value FROM (
    {_long_sql(["Num_Bank_Accounts", "Num_Credit_Card", "Interest_Rate"])})),
r AS (SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY value ASC NULLS LAST)::INTEGER AS rank,
             value FROM d)
SELECT * FROM r WHERE rank <= 10
"""

DESCRIBE_NUMERIC_SQL = """
WITH v AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT Monthly_Inhand_Salary, Num_Bank_Accounts::DOUBLE AS Num_Bank_Accounts,
                    Num_Credit_Card::DOUBLE AS Num_Credit_Card, Interest_Rate::DOUBLE AS Interest_Rate,
                    Delay_from_due_date::DOUBLE AS Delay_from_due_date, Num_Credit_Inquiries,
                    Credit_Utilization_Ratio, Total_EMI_per_month FROM credit_months)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  WHERE NOT isnan(value))
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max
FROM v GROUP BY column_name
"""

HISTOGRAM_SQL = """
WITH v AS (
  SELECT column_name, value FROM (
    UNPIVOT (SELECT Credit_Utilization_Ratio, Monthly_Inhand_Salary FROM credit_months)
    ON COLUMNS(*) INTO NAME column_name VALUE value)
  WHERE NOT isnan(value)),
m AS (SELECT column_name, min(value) AS lo, max(value) AS hi FROM v GROUP BY column_name),
b AS (SELECT column_name, lo, hi, i::INTEGER AS bin, lo + (hi - lo) * (i - 1) / 20 AS lower,
             lo + (hi - lo) * i / 20 AS upper FROM m, range(1, 21) t(i)),
c AS (SELECT v.column_name,
             CASE WHEN m.hi = m.lo THEN 1 ELSE least(20, 1 + floor((value - m.lo) / ((m.hi - m.lo) / 20)))::INTEGER END
               AS bin, count(*) AS n
      FROM v JOIN m USING (column_name) GROUP BY ALL)
SELECT b.column_name, b.bin, b.lower, b.upper, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c USING (column_name, bin)
"""

TABLE_PROFILE_SQL = f"""
WITH p AS ({_NAN_AS_NULL}),
c AS (
  SELECT column_index::INTEGER AS position, column_name,
         CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
              ELSE lower(data_type) END AS data_type
  FROM duckdb_columns() WHERE table_name = 'credit_months'),
n AS (
  SELECT column_name, count(value) AS non_null
  FROM ({_long_sql(PANEL_COLUMNS, "p", "VARCHAR")})
  GROUP BY column_name)
SELECT c.position, c.column_name, c.data_type, n.non_null, (SELECT count(*) FROM credit_months) AS n_rows,
       (SELECT count(*) FROM c)::INTEGER AS n_columns
FROM c JOIN n USING (column_name)
"""

DISTINCT_COUNT_SQL = f"""
WITH p AS ({_NAN_AS_NULL})
{" UNION ALL ".join(f"SELECT '{c}' AS column_name, count(DISTINCT {c}) AS n_distinct FROM p" for c in PANEL_COLUMNS)}
"""
