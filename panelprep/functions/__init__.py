"""Scalar column expressions: parsing, recoding and ratios (no Python UDFs)."""

from panelprep.functions.arith import ratio_feature, safe_divide
from panelprep.functions.text import (
    coerce_numeric, map_values, month_number, nan_to_null, parse_duration_months,
    strip_and_cast, strip_chars,
)

__all__ = [
    "coerce_numeric", "map_values",
    "month_number", "nan_to_null", "parse_duration_months", "ratio_feature",
    "safe_divide", "strip_and_cast", "strip_chars",
]
