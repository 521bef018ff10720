"""Column names, placeholder tokens and the raw panel schema.

The raw panel has one row per customer and month with 29 columns; most
numbers arrive as text with junk characters, and several columns use a
placeholder string instead of a missing value.
"""

from pyspark.sql import types as T

ROW_ID = "row_id"
ID = "ID"
CUSTOMER = "Customer_ID"
MONTH = "Month"
LABEL = "Credit_Score"

# Raw panel columns, in file order, with their stored types.
PANEL_FIELDS = [
    ("row_id", T.LongType()),
    ("ID", T.StringType()),
    ("Customer_ID", T.StringType()),
    ("Month", T.StringType()),
    ("Name", T.StringType()),
    ("Age", T.StringType()),
    ("SSN", T.StringType()),
    ("Occupation", T.StringType()),
    ("Annual_Income", T.StringType()),
    ("Monthly_Inhand_Salary", T.DoubleType()),
    ("Num_Bank_Accounts", T.LongType()),
    ("Num_Credit_Card", T.LongType()),
    ("Interest_Rate", T.LongType()),
    ("Num_of_Loan", T.StringType()),
    ("Type_of_Loan", T.StringType()),
    ("Delay_from_due_date", T.LongType()),
    ("Num_of_Delayed_Payment", T.StringType()),
    ("Changed_Credit_Limit", T.StringType()),
    ("Num_Credit_Inquiries", T.DoubleType()),
    ("Credit_Mix", T.StringType()),
    ("Outstanding_Debt", T.StringType()),
    ("Credit_Utilization_Ratio", T.DoubleType()),
    ("Credit_History_Age", T.StringType()),
    ("Payment_of_Min_Amount", T.StringType()),
    ("Total_EMI_per_month", T.DoubleType()),
    ("Amount_invested_monthly", T.StringType()),
    ("Payment_Behaviour", T.StringType()),
    ("Monthly_Balance", T.StringType()),
    ("Credit_Score", T.StringType()),
]

PANEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PANEL_FIELDS])
PANEL_COLUMNS = [n for n, _ in PANEL_FIELDS]

# Month names in calendar order; position + 1 is the month number.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Placeholder strings that stand for a missing value, per column.
PLACEHOLDERS = {
    "Occupation": "_______",
    "Credit_Mix": "_",
    "Changed_Credit_Limit": "_",
    "Payment_of_Min_Amount": "NM",
    "Payment_Behaviour": "!@9#%8",
    "Monthly_Balance": "__-333333333333333333333333333__",
}

# Text tokens that pandas-style CSV readers treat as missing.
CSV_NULL_TOKENS = ["", "NA", "NaN", "N/A", "NULL"]

# Class labels of the credit score, in sorted (code point) order.
CLASSES = ["Good", "Poor", "Standard"]

# Credit mix answer to the class it suggests; a simple baseline predictor.
MIX_BASELINE = {"Good": "Good", "Standard": "Standard", "Bad": "Poor"}
