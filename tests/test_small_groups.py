"""Customers of any size are repaired alike, and rows are moved as little as needed."""

import random
from panelprep.plans.cleaning import changed_cells, clean_full_frame, repair_full
from panelprep.schema import PANEL_SCHEMA
from tests.conftest import as_rows


def made_up_panel(spark, n=160):
    """Random rows of a few customers, invented for these tests."""
    rng, months = random.Random(5), ["January", "February", "March", "April", "May"]
    texts = {"Occupation": ["Nurse", "Cook", "_______"], "Annual_Income": ["900", "900_", "1200", "70000000"], "Age": ["30", "31", "-500"],
             "Num_of_Delayed_Payment": ["1", "2", "3_", "9000", None], "Changed_Credit_Limit": ["1.5", "2.5", "7.25", "_"],
             "Payment_of_Min_Amount": ["Yes", "No", "NM"], "Credit_Mix": ["Good", "_"], "Outstanding_Debt": ["5_"], "Monthly_Balance": ["1.5", "2", None],
             "Payment_Behaviour": ["Low", "High", "!@9#%8", None], "Type_of_Loan": ["Auto Loan, and Home Loan", None], "Amount_invested_monthly": ["3", "__10000__"],
             "Credit_History_Age": ["1 Years and 3 Months", "2 Years and 0 Months", None], "Month": months}
    numbers = {"Monthly_Inhand_Salary": [70.0, 80.0, None, float("nan")], "Num_Bank_Accounts": [1, 2, 900], "Num_Credit_Card": [3, 4, 900],
               "Interest_Rate": [2, 5], "Num_Credit_Inquiries": [1.0, 4.0, 2000.0, None], "Total_EMI_per_month": [5.0, 6.0, 90000.0]}
    rows = [{**dict.fromkeys(PANEL_SCHEMA.names), "row_id": i, "ID": f"r{i}", "Customer_ID": rng.choice("aaaabcdefghij"), "Credit_Score": "Good",
             **{c: rng.choice(v) for c, v in {**texts, **numbers}.items()}} for i in range(n)]
    return spark.createDataFrame([tuple(r.values()) for r in rows], PANEL_SCHEMA)


def exchanges(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange")


def test_large_customers_are_repaired_like_small_ones(spark):
    panel = made_up_panel(spark)
    one_way, split, mixed = (as_rows(repair_full(panel, most).collect()) for most in (1000, 0, 20))
    assert len(one_way) == 160
    assert one_way == split == mixed


def test_full_clean_moves_rows_once(spark):
    assert exchanges(clean_full_frame(made_up_panel(spark))) == 1


def test_changed_cells_are_dealt_before_they_are_compared(spark):
    plan = changed_cells(made_up_panel(spark))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" in plan[plan.rindex("HashAggregate", 0, plan.index("Generate")):plan.index("Generate")]


def test_full_clean_reads_each_row_in_few_passes(spark):
    plan = repair_full(made_up_panel(spark))._jdf.queryExecution().executedPlan().toString()
    # One line a step: three for statistics, three for incomes, two in the order of months.
    assert sum("Window [" in line for line in plan.splitlines()) <= 8
