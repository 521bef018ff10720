"""The three cleaning pipelines of the panel.

* quick: 17 model columns for the app network, fills in file order;
* starter: 10 columns for the starter network;
* full: per-customer profiling and repair of every column to 32 columns.

Each pipeline is a chain of column readings (one projection, no shuffle),
per-customer statistics joined back by key, and ordered fills over ranges of
customer and month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelprep.functions.arith import ratio_feature
from panelprep.functions.lists import count_from_list, right_aligned_slots
from panelprep.functions.text import coerce_numeric, map_values, nan_to_null, parse_duration_months
from panelprep.operators import groupstats as gs
from panelprep.operators import impute as im
from panelprep.operators import large_groups as lg
from panelprep.operators import masks as mk
from panelprep.operators import outliers as ol
from panelprep.operators import profile as pf
from panelprep.operators import small_groups as sg
from panelprep.operators.profile import upper_fences
from panelprep.operators.relational import seeded_hash
from panelprep.plans import common as cm
from panelprep.plans.repairs import EMI_RESTORE_SCORE, INCOME_MAX_REL, mask_emi
from panelprep.plans.transforms import LOAN_PAD, MIN_PAYMENT_CODES, _max_items
from panelprep.session import cut_lineage, write_output, write_run_table
from panelprep.sources.csv_files import read_csv, write_csv
from panelprep.sources.tables import read_panel

QUICK_COLUMNS = [
    ("ID", "string"), ("Age", "string"), ("Occupation", "string"), ("Annual_Income", "double"),
    ("Monthly_Inhand_Salary", "double"), ("Num_Credit_Card", "bigint"), ("Interest_Rate", "double"),
    ("Num_of_Delayed_Payment", "double"), ("Changed_Credit_Limit", "double"), ("Credit_Mix", "string"),
    ("Outstanding_Debt", "double"), ("Credit_Utilization_Ratio", "double"), ("Payment_of_Min_Amount", "string"),
    ("Payment_Behaviour", "string"), ("Monthly_Balance", "double"), ("Credit_Score", "string"),
    ("Income_to_Salary", "double"),
]
_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType()}
QUICK_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in QUICK_COLUMNS])
QUICK_FILLED = ["Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_of_Delayed_Payment",
                "Changed_Credit_Limit", "Credit_Mix", "Outstanding_Debt", "Payment_Behaviour", "Monthly_Balance"]

STARTER_COLUMNS = ["ID", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_Credit_Card",
                   "Interest_Rate", "Credit_Mix", "Credit_Utilization_Ratio", "Credit_Score"]


def clean_quick_frame(df: DataFrame, key: list[str] | None = None,
                      order: list[str] | None = None, keep: list[str] | None = None) -> DataFrame:
    """The quick clean of raw panel rows; ``key`` groups the fills (default
    the customer) and ``order`` is the file order (default ``row_id``). Columns
    named in ``keep`` stay in front, unchanged."""
    keep = keep or []
    key = key or cm.CUSTOMER_KEY
    order = order or cm.FILE_ORDER
    d = df.select(
        *dict.fromkeys([*key, *order, *keep]), "ID", "Age",
        cm.unplaceholder("Occupation").alias("Occupation"),
        mk.range_mask(cm.income(), hi=cm.INCOME_MAX).alias("Annual_Income"),
        cm.salary().alias("Monthly_Inhand_Salary"), "Num_Credit_Card",
        mk.range_mask("Interest_Rate", hi=cm.RATE_MAX).cast("double").alias("Interest_Rate"),
        cm.stripped("Num_of_Delayed_Payment", "double").alias("Num_of_Delayed_Payment"),
        cm.unplaceholder("Changed_Credit_Limit").try_cast("double").alias("Changed_Credit_Limit"),
        cm.unplaceholder("Credit_Mix").alias("Credit_Mix"),
        cm.stripped("Outstanding_Debt", "double").alias("Outstanding_Debt"),
        "Credit_Utilization_Ratio", "Payment_of_Min_Amount",
        cm.unplaceholder("Payment_Behaviour").alias("Payment_Behaviour"),
        coerce_numeric("Monthly_Balance").alias("Monthly_Balance"), "Credit_Score")
    # The medians come first: they read the panel, not the result of the fills.
    d = im.fill_group_median(d, key, ["Interest_Rate"])
    d = im.fill_forward_backward(d, key, order, QUICK_FILLED)
    d = d.withColumn("Income_to_Salary", ratio_feature("Annual_Income", "Monthly_Inhand_Salary"))
    return d.select(*keep, *[F.col(n).cast(t).alias(n) for n, t in QUICK_COLUMNS])


def clean_starter_frame(df: DataFrame) -> DataFrame:
    """The starter clean: age, occupation, income, salary, cards, rate and mix."""
    key, order = cm.CUSTOMER_KEY, cm.FILE_ORDER
    d = df.select(
        "row_id", "Customer_ID", "ID", cm.age().alias("Age"),
        cm.unplaceholder("Occupation").alias("Occupation"),
        mk.range_mask(cm.income(), hi=cm.INCOME_MAX).alias("Annual_Income"),
        cm.salary().alias("Monthly_Inhand_Salary"),
        mk.range_mask("Num_Credit_Card", hi=cm.CARDS_MAX).alias("Num_Credit_Card"),
        mk.range_mask("Interest_Rate", hi=cm.RATE_MAX).cast("double").alias("Interest_Rate"),
        cm.unplaceholder("Credit_Mix").alias("Credit_Mix"), "Credit_Utilization_Ratio", "Credit_Score")
    d = im.overwrite_group_median(d, key, ["Interest_Rate"])
    d = im.fill_forward_backward(d, key, order, ["Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary",
                                                 "Num_Credit_Card", "Credit_Mix"])
    return d.select(*STARTER_COLUMNS)


def clean_quick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quick clean of the raw panel to the 17 model columns."""
    return clean_quick_frame(read_panel(spark, data_dir))


LOGGED_TEXTS = ["Occupation", "Credit_Mix", "Payment_Behaviour"]
LOGGED_NUMBERS = ["Annual_Income", "Monthly_Inhand_Salary", "Interest_Rate", "Num_of_Delayed_Payment",
                  "Changed_Credit_Limit", "Outstanding_Debt", "Monthly_Balance"]


def changed_cells(panel: DataFrame) -> DataFrame:
    """Cells that the quick clean changes: row, column, the stored value as text and
    the new value as ``new_text`` or ``new_number``. A number that was only written
    otherwise isn't a change. Repeated rows are logged once; NaN counts as missing."""
    numeric = {c for c in LOGGED_NUMBERS if panel.schema[c].dataType == T.DoubleType()}
    stored = F.struct(*[(nan_to_null(F.col(c)) if c in numeric else F.col(c)).cast("string").alias(c)
                        for c in [*LOGGED_TEXTS, *LOGGED_NUMBERS]]).alias("_stored")
    # The stored values travel with their rows, so no join brings old and new together.
    d = clean_quick_frame(panel.select("*", stored), keep=["row_id", "_stored"])
    cells = []
    for c in [*LOGGED_TEXTS, *LOGGED_NUMBERS]:
        old, new = F.col(f"_stored.{c}"), F.col(c)
        same = (old if c in LOGGED_TEXTS else old.try_cast("double")) == new
        changed = (old.isNotNull() | new.isNotNull()) & ~F.coalesce(same, F.lit(False))
        text, number = (new, F.lit(None)) if c in LOGGED_TEXTS else (F.lit(None), new)
        cells.append(F.when(changed, F.struct(F.lit(c).alias("column_name"), old.alias("old_value"),
                                              text.cast("string").alias("new_text"), number.cast("double").alias("new_number"))))
    found = d.select("row_id", F.explode(F.array_compact(F.array(*cells))).alias("_c")).select("row_id", "_c.*")
    # Dealt first, cells aren't compared in the tasks that still hold the sorted rows.
    return found.repartition("row_id").distinct()


def cell_repair_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of the quick clean, written as a table."""
    return spark.read.parquet(write_output(changed_cells(read_panel(spark, data_dir)), "cell_repair_log", data_dir))


def clean_starter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starter clean of the raw panel to 10 columns."""
    return clean_starter_frame(read_panel(spark, data_dir))


FULL_MAD_RULES = {"Age": (80.0, False), "Num_Bank_Accounts": (2.0, True), "Num_Credit_Card": (2.0, True)}
FULL_FILLED = ["Age", "Occupation", "Num_Bank_Accounts", "Num_Credit_Card", "Num_of_Loan", "Num_Credit_Inquiries",
               "Credit_Mix", "Total_EMI_per_month"]


def full_columns(width: int) -> list[str]:
    return ["Customer_ID", "Age", "Occupation", "Annual_Income", "Monthly_Inhand_Salary", "Num_Bank_Accounts",
            "Num_Credit_Card", "Interest_Rate", "Num_of_Loan", "Delay_from_due_date", "Num_of_Delayed_Payment",
            "Changed_Credit_Limit", "Num_Credit_Inquiries", "Credit_Mix", "Outstanding_Debt",
            "Credit_Utilization_Ratio", "Credit_History_Age", "Payment_of_Min_Amount", "Total_EMI_per_month",
            "Amount_invested_monthly", "Payment_Behaviour", "Monthly_Balance", "Credit_Score",
            *[f"Last_Loan_{i}" for i in range(width, 0, -1)]]


def read_full_columns(df: DataFrame) -> DataFrame:
    """The panel's columns as the full clean reads them, before any repair."""
    return df.select(
        "row_id", "Customer_ID", cm.month_key().alias(cm.MONTH_KEY), cm.age().alias("Age"),
        cm.unplaceholder("Occupation").alias("Occupation"), cm.income().alias("Annual_Income"),
        cm.salary().alias("Monthly_Inhand_Salary"), cm.bank_accounts().alias("Num_Bank_Accounts"),
        "Num_Credit_Card", F.col("Interest_Rate").cast("double").alias("Interest_Rate"),
        count_from_list("Type_of_Loan").alias("Num_of_Loan"), "Delay_from_due_date",
        cm.stripped("Num_of_Delayed_Payment", "int").alias("Num_of_Delayed_Payment"),
        cm.unplaceholder("Changed_Credit_Limit").try_cast("double").alias("Changed_Credit_Limit"),
        cm.inquiries().alias("Num_Credit_Inquiries"), cm.unplaceholder("Credit_Mix").alias("Credit_Mix"),
        cm.stripped("Outstanding_Debt", "double").alias("Outstanding_Debt"), "Credit_Utilization_Ratio",
        parse_duration_months("Credit_History_Age").alias("Credit_History_Age"),
        map_values("Payment_of_Min_Amount", MIN_PAYMENT_CODES).cast("int").alias("Payment_of_Min_Amount"),
        nan_to_null(F.col("Total_EMI_per_month")).alias("Total_EMI_per_month"),
        mk.range_mask(cm.stripped("Amount_invested_monthly", "double"), hi=cm.INVESTED_MAX)
        .alias("Amount_invested_monthly"),
        cm.unplaceholder("Payment_Behaviour").alias("Payment_Behaviour"),
        cm.unplaceholder("Monthly_Balance").try_cast("double").alias("Monthly_Balance"), "Credit_Score", "Type_of_Loan")


EMI = "Total_EMI_per_month"
FULL_FENCED = ["Num_of_Delayed_Payment", "Num_Credit_Inquiries", EMI]


def full_limits(small: DataFrame, large: DataFrame | None) -> tuple[dict[str, float], dict[str, float | None]]:
    """The table-wide numbers that the full clean needs: the largest MAD of a customer by
    scored column, and the upper fences. They read only the columns concerned."""
    key, scored = cm.CUSTOMER_KEY, [*FULL_MAD_RULES, EMI]
    mads = sg.median_mad(small.select(*key, *scored), key, scored).agg(*[F.max(f"{c}__mad").alias(c) for c in scored]).first().asDict()
    if large is not None:
        for c, mad in ol.largest_mads(gs.median_mad(large, key, scored)).items():
            mads[c] = mad if mads[c] is None else max(mad, mads[c])
    d = sg.median_standardize(small.select(*key, *FULL_FENCED), key, [EMI], mads)
    if large is not None:
        d = d.unionByName(ol.median_standardize(large.select(*key, *FULL_FENCED), key, [EMI], mads))
    return mads, upper_fences(mask_emi(d, f"{EMI}_score"), FULL_FENCED)


FULL_MEDIANS = ["Interest_Rate", "Amount_invested_monthly", "Monthly_Balance"]
FULL_MODES = {"Num_of_Delayed_Payment": "median_trunc", "Changed_Credit_Limit": "mean", "Payment_of_Min_Amount": "min"}
INCOME_PAIR = ["Annual_Income", "Monthly_Inhand_Salary"]


def _set_aside(d: DataFrame, keep: list[str], name: str) -> DataFrame:
    """All columns but ``keep`` as the one column ``name``, which steps pass on in one piece."""
    return d.select(*keep, F.struct(*[c for c in d.columns if c not in keep]).alias(name))


def repair_customers(d: DataFrame, mads: dict[str, float], fences: dict[str, float | None], by) -> DataFrame:
    """All repairs of the full clean, with the group operators of module ``by``: those for
    small customers, whose rows are moved once, or those that split a customer."""
    key, order, scored = cm.CUSTOMER_KEY, cm.MONTH_ORDER, [*FULL_MAD_RULES, EMI]
    d = ol.mask_iqr_outliers(d, ["Num_of_Delayed_Payment", "Num_Credit_Inquiries"], floor=0, fences=fences)
    d = _set_aside(d, [*key, *order, *INCOME_PAIR, *scored, *FULL_MEDIANS, *FULL_MODES, "Payment_Behaviour"], "_later")
    d = by.score_and_fill(d, key, scored, mads, FULL_MEDIANS, FULL_MODES, "Payment_Behaviour", suffix="__s").withColumns({
        "Interest_Rate": F.col("Interest_Rate__med"),
        "Amount_invested_monthly": F.coalesce("Amount_invested_monthly", "Amount_invested_monthly__med"),
        "Monthly_Balance": F.coalesce("Monthly_Balance", "Monthly_Balance__med"),
    }).drop(*[f"{c}__med" for c in FULL_MEDIANS])
    d = mask_emi(ol.apply_score_masks(d, FULL_MAD_RULES, suffix="__s"), EMI + "__s")
    d = ol.mask_iqr_outliers(d, [EMI], fences=fences)
    d = by.restore_emptied_groups(d, key, EMI, "_orig", EMI + "__s", EMI_RESTORE_SCORE).drop("_orig", EMI + "__s")
    d = _set_aside(d, [*key, *order, *INCOME_PAIR], "_done")
    d = im.reconcile_pair(d, key, order, *INCOME_PAIR, INCOME_MAX_REL, by=by, fill=False)
    d = d.select("*", "_done.*").drop("_done").select("*", "_later.*").drop("_later")
    # Everything that needs the month order only is repaired in one pass.
    return by.repair_in_order(d, key, order, [*INCOME_PAIR, *FULL_FILLED, "Payment_Behaviour"], ["Credit_History_Age"])


def repair_full(df: DataFrame, most: int = sg.MOST_ROWS) -> DataFrame:
    """The fully cleaned rows, with loan lists as stored and minimum payments as codes.
    Customers with more than ``most`` rows are split over tasks."""
    small, large = sg.by_size(df, "Customer_ID", most)
    small = read_full_columns(small)
    if large is None:
        return repair_customers(small.repartition("Customer_ID"), *full_limits(small, None), by=sg)
    # Many steps read these rows, and none should look for them in the whole panel.
    large = df.sparkSession.read.parquet(write_run_table(read_full_columns(large), "large_customers"))
    limits = full_limits(small, large)
    return repair_customers(small.repartition("Customer_ID"), *limits, by=sg).unionByName(repair_customers(large, *limits, by=lg))


def spread_full(d: DataFrame, width: int) -> DataFrame:
    """The output columns: loan lists in ``width`` right-aligned slots, answers as text."""
    slots = right_aligned_slots("Type_of_Loan", width, LOAN_PAD)
    answer = map_values("Payment_of_Min_Amount", {v: k for k, v in MIN_PAYMENT_CODES.items()})
    return d.withColumns({"Payment_of_Min_Amount": answer, **{f"Last_Loan_{i + 1}": s for i, s in enumerate(slots)}}).select(
        "row_id", *full_columns(width))


def clean_full_frame(df: DataFrame) -> DataFrame:
    """Full per-customer repair: robust outlier masks, IQR fences, income and
    salary reconciliation, median and mode fills, the history counter and
    neighbour fills, with loan lists split into right-aligned slots."""
    return spread_full(repair_full(df), _max_items(df))


def shuffle_full(df: DataFrame, seed: int = 42) -> DataFrame:
    """The rows in a seeded random order: dealt and then sorted by a random number, the
    rows of all files together are shuffled."""
    place = seeded_hash(["row_id", "Customer_ID"], seed)
    return df.repartition(place).sortWithinPartitions(place, "row_id")


def clean_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full clean to 32 columns, shuffled and written as CSV; the written rows."""
    panel = read_panel(spark, data_dir)
    # Loan lists are spread over their slots last, so narrow rows are shuffled.
    d = spread_full(shuffle_full(repair_full(panel)), _max_items(panel)).drop("row_id")
    return read_csv(spark, write_csv(d, "clean_full", data_dir), d.schema)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and repeated values per column of the fully
    cleaned panel, plus whole-row repeats, to show what cleaning left."""
    # Two profiles read the cleaned rows: write them once, by column, which takes far
    # less room than rows do.
    d = spark.read.parquet(write_run_table(clean_full_frame(read_panel(spark, data_dir)).drop("row_id"), "cleaned_rows"))
    per_col = pf.column_repeats(d)
    rows = pf.duplicate_count(d)
    whole = rows.select(F.lit("<all columns>").alias("column_name"), F.lit(None).cast("bigint").alias("nulls"),
                        "n_distinct", F.col("n_duplicates").alias("n_repeated"))
    return per_col.unionByName(whole)


def profile_by_class(cleaned: DataFrame, raw: DataFrame, label: str = "Credit_Score") -> DataFrame:
    """Nulls, distinct values and extremes of each column of ``cleaned`` by ``label``,
    beside the nulls and distinct values of the column of the same name in ``raw``.

    NaN is null; numbers count as equal up to six decimals; texts have no extremes.
    Columns that ``raw`` lacks have no raw figures."""
    def cells(df: DataFrame, stored: bool) -> DataFrame:
        values = []
        for c in (c for c in cleaned.columns if c != label and c in df.columns):
            is_text = df.schema[c].dataType == T.StringType()
            number = F.lit(None).cast("double") if is_text else nan_to_null(F.col(c).cast("double"))
            values.append(F.struct(F.lit(c).alias("column_name"), (F.col(c) if is_text else F.lit(None).cast("string")).alias("text"),
                                   number.alias("number")))
        return df.select(label, F.lit(stored).alias("stored"), F.explode(F.array(*values)).alias("_c")).select(label, "stored", "_c.*")

    # Equal values are merged before any are brought together, so large classes do no harm.
    values = (cells(cleaned, False).unionByName(cells(raw, True))
              .groupBy(label, "column_name", "stored", "text", F.round("number", 6).alias("rounded"))
              .agg(F.count("*").alias("n"), F.min("number").alias("low"), F.max("number").alias("high")))
    missing = F.col("text").isNull() & F.col("rounded").isNull()
    of = lambda stored, value: F.sum(F.when(F.col("stored") == stored, value))
    nulls, distinct = F.when(missing, F.col("n")).otherwise(0), F.when(missing, 0).otherwise(1)
    fresh = ~F.col("stored")
    return values.groupBy(label, "column_name").agg(
        of(False, F.col("n")).alias("n_rows"), of(False, nulls).alias("n_null"), of(False, distinct).cast("long").alias("n_distinct"),
        F.min(F.when(fresh, F.col("low"))).alias("min_value"), F.max(F.when(fresh, F.col("high"))).alias("max_value"),
        of(True, nulls).alias("raw_null"), of(True, distinct).cast("long").alias("raw_distinct"))


def clean_full_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the full clean changes, by column and credit class."""
    panel = read_panel(spark, data_dir)
    return profile_by_class(clean_full_frame(panel).drop("row_id"), panel)


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quick-cleaned panel as CSV with a header and read it back."""
    d = clean_quick_frame(read_panel(spark, data_dir))
    path = write_csv(d, "export_clean_csv", data_dir)
    return read_csv(spark, path, QUICK_SCHEMA)
