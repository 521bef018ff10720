"""Column readings shared by the panel jobs.

Each helper states how one dirty panel column is read: which junk is
removed, which placeholder means missing and which range is plausible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelprep.functions.text import month_number, nan_to_null, strip_chars
from panelprep.operators.masks import range_mask
from panelprep.schema import PLACEHOLDERS

# Rows of a customer are put in month order (unknown names last), then file order.
MONTH_KEY = "_month_key"
MONTH_ORDER = [MONTH_KEY, "row_id"]
FILE_ORDER = ["row_id"]
CUSTOMER_KEY = ["Customer_ID"]

# Plausible ranges used by the cleaning jobs.
AGE_MAX = 100
INCOME_MAX = 180000
CARDS_MAX = 11
RATE_MAX = 34
INVESTED_MAX = 8000


def month_key() -> Column:
    return F.coalesce(month_number("Month"), F.lit(13))


def stripped(c: str, dtype: str) -> Column:
    """Every '_' removed, read as ``dtype``; text that is still no number gives null."""
    return strip_chars(c).try_cast(dtype)


def strict_stripped(c: str, dtype: str) -> Column:
    """Every '_' removed, read as ``dtype``; other junk fails the query."""
    raw = strip_chars(c)
    val = raw.try_cast(dtype)
    return F.when(raw.isNotNull() & val.isNull(),
                  F.raise_error(F.concat(F.lit(f"{c}: not a number: "), raw)).cast(dtype)).otherwise(val)


def strict_cast(c: Column, dtype: str, label: str) -> Column:
    """Cast that fails the query instead of giving null for bad text."""
    val = c.try_cast(dtype)
    return F.when(c.isNotNull() & val.isNull(),
                  F.raise_error(F.concat(F.lit(f"{label}: not a number: "), c.cast("string"))).cast(dtype)
                  ).otherwise(val)


def unplaceholder(c: str) -> Column:
    """The column with its placeholder token as null."""
    return F.when(F.col(c) != F.lit(PLACEHOLDERS[c]), F.col(c))


def age() -> Column:
    return range_mask(stripped("Age", "int"), 0, AGE_MAX, lo_inclusive=False)


def income() -> Column:
    return stripped("Annual_Income", "double")


def salary() -> Column:
    return nan_to_null(F.col("Monthly_Inhand_Salary"))


def inquiries() -> Column:
    return nan_to_null(F.col("Num_Credit_Inquiries"))


def bank_accounts() -> Column:
    return range_mask("Num_Bank_Accounts", 0)
