"""Row-key joins, seeded sampling, sorts and set operations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.operators.ordered import global_position


def attach_columns(df: DataFrame, other: DataFrame, row_key: str) -> DataFrame:
    """Attach derived columns one-to-one on a row key."""
    return df.join(other, row_key, "inner")


def update_from(df: DataFrame, other: DataFrame, row_key: str, col: str,
                flag: str | None = None) -> DataFrame:
    """Replace ``col`` on rows whose key appears in ``other`` (one row per
    key), even with null; optionally add a boolean ``flag`` column."""
    o = other.select(F.col(row_key).alias("_uk"), F.col(col).alias("_uv"), F.lit(True).alias("_hit"))
    d = df.join(o, df[row_key] == o["_uk"], "left")
    hit = F.coalesce(F.col("_hit"), F.lit(False))
    d = d.withColumn(col, F.when(hit, F.col("_uv")).otherwise(F.col(col)))
    if flag:
        d = d.withColumn(flag, hit)
    return d.drop("_uk", "_uv", "_hit")


def seeded_hash(cols: list[str], seed) -> Column:
    """A 64-bit pseudo-random number from the values and a seed; the same in
    every partitioning and row order."""
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0000")) for c in cols]
    return F.conv(F.substring(F.md5(F.concat_ws(":", *parts)), 1, 15), 16, 10).cast("long")


def sample_entities(df: DataFrame, key: str, n: int = 5, seed: int = 41) -> DataFrame:
    """All rows of ``n`` distinct entities chosen by a seeded hash."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    chosen = keys.orderBy(seeded_hash([key], seed), key).limit(n)
    # At most n keys, so the broadcast is bounded.
    return df.join(F.broadcast(chosen), key, "left_semi")


def sort_positions(df: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total sort, in parallel."""
    return global_position(df, order, name)


def shuffle_rows(df: DataFrame, row_cols: list[str], seed: int = 42, name: str = "position") -> DataFrame:
    """A seeded random permutation, numbered 1..n; rows that are exact copies
    take consecutive positions."""
    d = df.withColumn("_h", seeded_hash(row_cols, seed))
    return global_position(d, ["_h", *row_cols], name).drop("_h")


def head_rows(df: DataFrame, order: list[Column | str], n: int, offset: int = 0,
              name: str = "position") -> DataFrame:
    """The first ``n`` rows (after ``offset``) in order, with positions.

    A distributed top-k; only ``n + offset`` rows are numbered in one task.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(n + offset)
    pos = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.withColumn(name, pos).where(F.col(name) > offset)


def smallest_distinct(df: DataFrame, cols: list[str], k: int) -> DataFrame:
    """Per column the ``k`` smallest distinct values, nulls last, ranked 1..k.

    Each column is a distributed top-k of its distinct values.
    """
    from pyspark.sql import Window
    parts = []
    for c in cols:
        parts.append(df.select(F.col(c).alias("value")).distinct()
                     .orderBy(F.asc_nulls_last("value")).limit(k)
                     .select(F.lit(c).alias("column_name"), "value"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("column_name").orderBy(F.asc_nulls_last("value"))
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def distinct_across_columns(df: DataFrame, cols: list[str], name: str = "value") -> DataFrame:
    """Union of the distinct values of several columns."""
    return df.select(F.explode(F.array(*[F.col(c) for c in cols])).alias(name)).distinct()
