"""Joins with tables that hold one row for each language, source or the like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.session import cut_lineage

MOST_BROADCAST = 200_000  # rows of a few numbers and names each


def counted_small(table: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """``table``, written once and marked for broadcasting if it has at most
    ``most`` rows, so that rows with a frequent key stay where they are. A
    larger one joins by a shuffle, where adaptive execution splits frequent keys."""
    table = cut_lineage(table)
    return F.broadcast(table) if table.count() <= most else table


def as_text(name: str) -> Column:
    """The column as text, null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
