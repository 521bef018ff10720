"""Imputation. "Fill" changes only nulls; "overwrite" also replaces observed
values. Order-dependent fills use the split scans of
:mod:`panelprep.operators.ordered`; statistic-based fills use per-entity
aggregates joined back by key. ``few`` says that there are few entities, however many rows
they have: joining statistics then moves no rows."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.operators import groupstats as gs
from panelprep.operators.ordered import fill_forward_backward, repair_in_order


def fill_forward_global_backward(df: DataFrame, key: list[str], row_order: str, cols: list[str],
                                 **kw) -> DataFrame:
    """Forward fill within the entity in file order, then back-fill what is
    still null from the next non-null value of the whole table, whichever
    entity it belongs to (compatibility mode)."""
    d = fill_forward_backward(df, key, [row_order], cols, backward=False, **kw)
    d = d.withColumn("_rev", -F.col(row_order))
    d = fill_forward_backward(d, [], ["_rev"], cols, backward=False, **kw)
    return d.drop("_rev")


def attach_medians(df: DataFrame, key: list[str], cols: list[str], few: bool = False) -> DataFrame:
    """Adds the entity's median of each column as ``<col>__med``."""
    return gs.attach(df, gs.medians(df, key, cols), key, few)


def fill_group_median(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Nulls take the entity's median."""
    d = gs.attach(df, gs.medians(df, key, cols), key)
    return d.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__med")) for c in cols}).drop(
        *[f"{c}__med" for c in cols])


def overwrite_group_median(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Every row takes the entity's median (null if it has no values)."""
    d = gs.attach(df, gs.medians(df, key, cols), key)
    return d.withColumns({c: F.col(f"{c}__med") for c in cols}).drop(*[f"{c}__med" for c in cols])


def _modes(df, key, cols, dtype, fields):
    return gs.wide(gs.mode_summary(df, key, cols, dtype, median="median_modes" in fields), key, cols, fields)


def overwrite_group_mode(df: DataFrame, keys: list[str], col: str, dtype: str = "double") -> DataFrame:
    """Overwrite with the smallest mode of the composite group; rows with a
    null key part keep their value."""
    ok = F.lit(True)
    for k in keys:
        ok = ok & F.col(k).isNotNull()
    stats = _modes(df.where(ok), keys, [col], dtype, ["min_mode"])
    d = gs.attach(df, stats, keys)
    return d.withColumn(col, F.when(ok, F.col(f"{col}__min_mode").cast(df.schema[col].dataType))
                        .otherwise(F.col(col))).drop(f"{col}__min_mode")


def fill_group_mode(df: DataFrame, key: list[str], cols: list[str], dtype: str = "string") -> DataFrame:
    """Nulls take the entity's smallest mode."""
    d = gs.attach(df, _modes(df, key, cols, dtype, ["min_mode"]), key)
    return d.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__min_mode").cast(df.schema[c].dataType))
                          for c in cols}).drop(*[f"{c}__min_mode" for c in cols])


def fill_median_of_modes(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Nulls take the sole mode, else the median of the tied modes truncated
    toward zero."""
    d = gs.attach(df, _modes(df, key, cols, "double", ["median_modes"]), key)
    return d.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__median_modes").cast("int").cast(df.schema[c].dataType))
                          for c in cols}).drop(*[f"{c}__median_modes" for c in cols])


def fill_mean_of_modes(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Nulls take the mean of the entity's modes."""
    d = gs.attach(df, _modes(df, key, cols, "double", ["mean_modes"]), key)
    return d.withColumns({c: F.coalesce(F.col(c), F.col(f"{c}__mean_modes")) for c in cols}).drop(
        *[f"{c}__mean_modes" for c in cols])


MODE_RULES = {"min": "min_mode", "mean": "mean_modes", "median_trunc": "median_modes"}


def fill_from_modes(df: DataFrame, key: list[str], rules: dict[str, str], few: bool = False) -> DataFrame:
    """Fill the nulls of several numeric columns from the entity's modes with
    one histogram and one join; ``rules`` maps column -> ``"min"`` (smallest
    mode), ``"mean"`` (mean of the tied modes) or ``"median_trunc"`` (median
    of the tied modes truncated toward zero). Same results as the separate
    fills, with one shuffle of the rows instead of one per column."""
    cols = list(rules)
    fields = sorted({MODE_RULES[r] for r in rules.values()})
    d = gs.attach(df, _modes(df, key, cols, "double", fields), key, few)
    new = {}
    for c, rule in rules.items():
        stat = F.col(f"{c}__{MODE_RULES[rule]}")
        if rule == "median_trunc":
            stat = stat.cast("int")
        new[c] = F.coalesce(F.col(c), stat.cast(df.schema[c].dataType))
    return d.withColumns(new).drop(*[f"{c}__{f}" for c in cols for f in fields])


def set_sole_mode(df: DataFrame, key: list[str], col: str, only_nulls: bool = False, few: bool = False) -> DataFrame:
    """Rows of entities with exactly one mode take it (only their nulls with ``only_nulls``)."""
    d = gs.attach(df, _modes(df, key, [col], "string", ["n_modes", "min_mode"]), key, few)
    mode = F.when(F.col(f"{col}__n_modes") == 1, F.col(f"{col}__min_mode").cast(df.schema[col].dataType))
    new = F.coalesce(F.col(col), mode) if only_nulls else F.coalesce(mode, F.col(col))
    return d.withColumn(col, new).drop(f"{col}__n_modes", f"{col}__min_mode")


def mode_or_neighbour_fill(df: DataFrame, key: list[str], order: list[str], col: str,
                           only_nulls: bool = False) -> DataFrame:
    """With exactly one mode the entity's rows take it (only its nulls with
    ``only_nulls``); otherwise nulls are filled from neighbouring rows."""
    # Entities that took their mode have no nulls left to fill.
    return fill_forward_backward(set_sole_mode(df, key, col, only_nulls), key, order, [col])


def rebuild_counter(df: DataFrame, key: list[str], order: list[str], col: str) -> DataFrame:
    """Overwrite with ``m + (pos - p)``: ``pos`` numbers the entity's rows in
    order, ``m`` is its smallest value and ``p`` the first position holding
    it. Entities without values give null."""
    return repair_in_order(df, key, order, [], [col])


def restore_emptied_groups(df: DataFrame, key: list[str], col: str, original: str,
                           original_score: str, max_score: float = 80, few: bool = False) -> DataFrame:
    """Entities that masking left without values get ``original`` back on
    rows whose ``original_score`` is at most ``max_score``."""
    w = df.groupBy(*key).agg(F.count(col).alias("_left"))
    d = gs.attach(df, w, key, few)
    restore = (F.col("_left") == 0) & (F.col(original_score) <= max_score)
    return d.withColumn(col, F.when(restore, F.col(original)).otherwise(F.col(col))).drop("_left")


def reconcile_pair(df: DataFrame, key: list[str], order: list[str], a: str, b: str,
                   max_rel: float = 500, by=None, fill: bool = True) -> DataFrame:
    """Repair two related amounts (income ``a`` and salary ``b``) together:

    1. rows with ``b``: ``a`` becomes the smallest mode of group (key, b);
    2. rows with ``a``: ``b`` is filled within group (key, a);
    3. ``a`` is nulled where ``b`` is still null;
    4. both are nulled where ``a``'s relative gap from the entity median
       exceeds ``max_rel``;
    5. both are filled within the entity.

    ``by`` is the module whose group operators are used, by default this one. Without
    ``fill``, step 5 is left to the caller, who may fill other columns in the same pass.
    """
    from panelprep.functions.arith import safe_divide
    by = by or sys.modules[__name__]
    d = by.overwrite_group_mode(df, [*key, b], a)
    filled = by.fill_forward_backward(d.withColumn("_b0", F.col(b)), [*key, a], order, [b])
    d = filled.withColumn(b, F.when(F.col(a).isNotNull(), F.col(b)).otherwise(F.col("_b0"))).drop("_b0")
    d = d.withColumn(a, F.when(F.col(b).isNull(), F.lit(None)).otherwise(F.col(a)))
    d = by.attach_medians(d, key, [a])
    rel = safe_divide(F.col(a) - F.col(f"{a}__med"), F.col(f"{a}__med"))
    far = F.coalesce(rel > max_rel, F.lit(False))
    d = d.withColumns({a: F.when(far, F.lit(None)).otherwise(F.col(a)),
                       b: F.when(far, F.lit(None)).otherwise(F.col(b))}).drop(f"{a}__med")
    return by.fill_forward_backward(d, key, order, [a, b]) if fill else d


__all__ = [
    "attach_medians", "fill_forward_backward", "fill_forward_global_backward", "fill_group_median",
    "fill_from_modes", "fill_group_mode", "fill_mean_of_modes", "fill_median_of_modes", "mode_or_neighbour_fill",
    "overwrite_group_median", "overwrite_group_mode", "rebuild_counter",
    "reconcile_pair", "repair_in_order", "set_sole_mode", "restore_emptied_groups",
]
