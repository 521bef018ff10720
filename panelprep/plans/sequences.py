"""Checks and changes along each customer's months.

Rows of a customer are taken in month order (unknown month names last),
then file order; the ordered scans keep a hot customer parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.operators import groupstats as gs
from panelprep.operators import profile as pf
from panelprep.operators.ordered import fill_forward_backward, in_pieces, previous_values
from panelprep.operators.outliers import median_standardize
from panelprep.plans import common as cm
from panelprep.sources.tables import read_panel


def _changes(d: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<col>_change``: value minus the previous row's value of the customer."""
    d = d.withColumn(cm.MONTH_KEY, cm.month_key())
    d = previous_values(d, cm.CUSTOMER_KEY, cm.MONTH_ORDER, cols)
    return d.withColumns({c + "_change": (F.col(c) - F.col(c + "_prev")).cast("double") for c in cols})


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row, change in credit inquiries since the customer's previous month."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", "Month",
                                           cm.inquiries().alias("inq"))
    return _changes(d, ["inq"]).select("row_id", "Customer_ID", F.col("inq_change").alias("change"))


def net_change_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of month-to-month inquiry changes per customer."""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", "Month",
                                           cm.inquiries().alias("inq"))
    d = _changes(d, ["inq"])
    return d.groupBy("Customer_ID").agg(F.coalesce(F.sum("inq_change"), F.lit(0.0)).alias("net_change"))


def month_change_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each month-to-month change of inquiries and bank accounts occurs."""
    d = read_panel(spark, data_dir).select(
        "row_id", "Customer_ID", "Month", cm.inquiries().alias("Num_Credit_Inquiries"),
        F.col("Num_Bank_Accounts").cast("double").alias("Num_Bank_Accounts"))
    cols = ["Num_Credit_Inquiries", "Num_Bank_Accounts"]
    d = _changes(d, cols)
    long = d.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c + "_change").alias("change")) for c in cols
    ])).alias("_c")).select("_c.*").where(F.col("change").isNotNull())
    return long.groupBy("column_name", "change").agg(F.count(F.lit(1)).alias("n"))


def age_sequence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: is the cleaned age constant, or does it step up by one once?"""
    d = read_panel(spark, data_dir).select("row_id", "Customer_ID", cm.month_key().alias(cm.MONTH_KEY),
                                           cm.age().alias("age"))
    d = in_pieces(d, cm.CUSTOMER_KEY, cm.MONTH_ORDER)
    d = fill_forward_backward(d, cm.CUSTOMER_KEY, cm.MONTH_ORDER, ["age"])
    d = previous_values(d, cm.CUSTOMER_KEY, cm.MONTH_ORDER, ["age"])
    diff = F.col("age") - F.col("age_prev")
    out = d.groupBy("Customer_ID").agg(F.count_if(diff == 0).alias("n_zero"),
                                       F.count_if(diff == 1).alias("n_one"))
    valid = (F.col("n_zero") == 7) | ((F.col("n_one") == 1) & (F.col("n_zero") + F.col("n_one") == 7))
    return out.withColumn("valid", valid)


def deviation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of bank account counts and of their per-customer robust scores."""
    d = read_panel(spark, data_dir).select("Customer_ID", cm.bank_accounts().alias("x"))
    stats = gs.median_mad(d, cm.CUSTOMER_KEY, ["x"])
    max_mad = stats.agg(F.max("mad")).first()[0]
    d = median_standardize(d, cm.CUSTOMER_KEY, ["x"], fallback={"x": max_mad})
    long = d.select(F.explode(F.array(
        F.struct(F.lit("value").alias(pf.COL), F.col("x").cast("double").alias(pf.VAL)),
        F.struct(F.lit("score").alias(pf.COL), F.col("x_score").alias(pf.VAL)),
    )).alias("_s")).select("_s.*")
    moments = long.groupBy(pf.COL).agg(
        F.count_if(F.col(pf.VAL).isNull()).alias("nulls"), F.count(pf.VAL).alias("count"),
        F.avg(pf.VAL).alias("mean"), F.stddev_samp(pf.VAL).alias("std"))
    q = pf.quantile_table(long, [0.25, 0.5, 0.75]).drop("count")
    out = moments.join(q, pf.COL, "left")
    q1, q3 = F.col("q")[0], F.col("q")[2]
    return out.select(
        F.col(pf.COL).alias("series"), "nulls", "count", "mean", "std", F.col("min").cast("double").alias("min"),
        q1.alias("q1"), F.col("q")[1].alias("median"), q3.alias("q3"), F.col("max").cast("double").alias("max"),
        (q1 - 1.5 * (q3 - q1)).alias("lower_fence"), (q3 + 1.5 * (q3 - q1)).alias("upper_fence"),
        F.when(F.col(pf.COL) == "score", F.lit(max_mad).cast("double")).alias("max_mad"))


# Inquiry changes along each customer's rows in month order (unknown names
# last), then row id; NaN reads as null.
_INQUIRY_CHANGES = """
SELECT row_id, Customer_ID,
       inq - lag(inq) OVER (PARTITION BY Customer_ID ORDER BY month_no NULLS LAST, row_id) AS change
FROM (SELECT row_id, Customer_ID,
             CASE WHEN isnan(Num_Credit_Inquiries) THEN NULL ELSE Num_Credit_Inquiries END AS inq,
             list_position(['January', 'February', 'March', 'April', 'May', 'June', 'July',
                            'August', 'September', 'October', 'November', 'December'], Month) AS month_no
      FROM credit_months)
"""

MONTH_OVER_MONTH_CHANGE_SQL = _INQUIRY_CHANGES

NET_CHANGE_PER_CUSTOMER_SQL = f"""
SELECT Customer_ID, coalesce(sum(change), 0)::DOUBLE AS net_change
FROM ({_INQUIRY_CHANGES}) GROUP BY Customer_ID
"""
