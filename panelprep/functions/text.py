"""Text repair and parsing expressions for dirty panel columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelprep.schema import MONTH_NAMES

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes null, so that comparisons and statistics skip it."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def strip_chars(c, junk: str = "_") -> Column:
    """Remove every occurrence of ``junk`` from the text."""
    return F.replace(_col(c), F.lit(junk), F.lit(""))


def strip_and_cast(c, dtype: str, junk: str = "_") -> Column:
    """Remove every ``junk`` character, then cast strictly.

    Signs and nulls are kept. With ANSI mode on, text that is still not a
    number of the target kind makes the query fail instead of giving null.
    """
    return strip_chars(c, junk).cast(dtype)


def strip_space(c) -> Column:
    """Remove spaces, tabs and line breaks around the text."""
    return F.btrim(_col(c), F.lit(" \t\n\r\f\v"))


def coerce_numeric(c, dtype: str = "double") -> Column:
    """Parse a decimal number, or give null when the text is not one.

    Surrounding white space is ignored; underscores are not removed.
    """
    t = strip_space(c)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast(dtype))


def map_values(c, mapping: dict) -> Column:
    """Recode by literal lookup; values missing from the map become null."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def month_number(c) -> Column:
    """English month name ('January' ... 'December') to 1 ... 12, else null."""
    return map_values(c, {m: i + 1 for i, m in enumerate(MONTH_NAMES)}).cast("int")


def parse_duration_months(c) -> Column:
    """'Y Years and M Months' anywhere in the text to 12 * Y + M, else null."""
    pat = r"([0-9]+) Years and ([0-9]+) Months"
    c = _col(c)
    found = c.rlike(pat)
    years = F.regexp_extract(c, pat, 1).try_cast("int")
    months = F.regexp_extract(c, pat, 2).try_cast("int")
    return F.when(found, years * 12 + months).cast("int")
