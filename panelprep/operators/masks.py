"""Projections, filters and masks. A filter removes rows; a mask keeps the
row and nulls the cell."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.functions.text import strip_space


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove columns; unknown names fail, repeated names are allowed."""
    have = {c.lower() for c in df.columns}
    missing = sorted({c for c in cols if c.lower() not in have})
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.drop(*dict.fromkeys(cols))


def select_columns(df: DataFrame, cols: list[str], rename: dict[str, str] | None = None) -> DataFrame:
    """Project and reorder, renaming where asked."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in cols])


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate is true."""
    return df.where(predicate)


def filter_by_group(df: DataFrame, key: list[str], stat: Column,
                    predicate: Callable[[Column], Column]) -> DataFrame:
    """Keep every row of the entities whose aggregate ``stat`` passes."""
    keep = df.groupBy(*key).agg(stat.alias("_stat")).where(predicate(F.col("_stat"))).select(*key)
    return df.join(keep, key, "left_semi")


def mask_placeholders(df: DataFrame, tokens: dict[str, str | list[str]]) -> DataFrame:
    """Null exact matches of placeholder strings, per column."""
    new = {}
    for c, t in tokens.items():
        t = [t] if isinstance(t, str) else list(t)
        new[c] = F.when(~F.col(c).isin(t), F.col(c))
    return df.withColumns(new)


def range_mask(c, lo=None, hi=None, lo_inclusive: bool = True, hi_inclusive: bool = True) -> Column:
    """The value where it lies within the bounds, else null."""
    c = F.col(c) if isinstance(c, str) else c
    ok = F.lit(True)
    if lo is not None:
        ok = ok & ((c >= lo) if lo_inclusive else (c > lo))
    if hi is not None:
        ok = ok & ((c <= hi) if hi_inclusive else (c < hi))
    return F.when(ok, c)


def mask_range(df: DataFrame, col: str, lo=None, hi=None, lo_inclusive: bool = True,
               hi_inclusive: bool = True) -> DataFrame:
    """Null values outside fixed bounds; either bound is optional."""
    return df.withColumn(col, range_mask(col, lo, hi, lo_inclusive, hi_inclusive))


def mask_where(df: DataFrame, cols: list[str], predicate: Column) -> DataFrame:
    """Null ``cols`` where the predicate is true; a null predicate keeps them."""
    return df.withColumns({c: F.when(predicate, F.lit(None)).otherwise(F.col(c)) for c in cols})


def mask_cells(df: DataFrame, masks: DataFrame, row_key: str = "row_id",
               name_col: str = "column_name") -> DataFrame:
    """Null the cells named by ``masks`` rows of (row key, column name).

    Names match the frame's columns ignoring case and surrounding white
    space; unknown names and row keys do nothing, repeats act once. The mask
    list is reduced to one row per row key before an equi-join, so it may be
    as large as the panel.
    """
    lookup = {c.lower(): c for c in df.columns}
    pairs = []
    for k, v in lookup.items():
        pairs += [F.lit(k), F.lit(v)]
    target = F.try_element_at(F.create_map(*pairs), F.lower(strip_space(name_col)))
    per_row = (masks.select(F.col(row_key).alias("_rk"), target.alias("_c"))
               .where(F.col("_c").isNotNull())
               .groupBy("_rk").agg(F.collect_set("_c").alias("_masked")))
    d = df.join(per_row, df[row_key] == per_row["_rk"], "left")
    new = {c: F.when(F.coalesce(F.array_contains("_masked", c), F.lit(False)), F.lit(None).cast(df.schema[c].dataType))
           .otherwise(F.col(c)) for c in lookup.values()}
    return d.withColumns(new).select(*df.columns)
