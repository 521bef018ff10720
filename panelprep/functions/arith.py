"""Arithmetic expressions that give null instead of failing or infinity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_divide(num, den) -> Column:
    """num / den, null when either is null or den is 0."""
    num = F.col(num) if isinstance(num, str) else num
    den = F.col(den) if isinstance(den, str) else den
    return F.try_divide(num.cast("double"), den.cast("double"))


def ratio_feature(num, den, scale: float = 12.0) -> Column:
    """num / (scale * den): annual income over twelve months of salary."""
    den = F.col(den) if isinstance(den, str) else den
    return safe_divide(num, den * F.lit(scale))
