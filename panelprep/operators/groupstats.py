"""Per-entity statistics computed by aggregation, then joined back to rows.

Statistics start from a value histogram ``(key, column, value) -> n``: the
histogram is built with map-side partial aggregation, so a hot entity is
reduced to its distinct values before any shuffle. Medians and MADs are then
found by counting along the sorted histogram, split over tasks, and all
statistics are attached to rows with one equi-join on the key (adaptive execution splits a
hot key's partition on the row side).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.operators.ordered import weighted_quantiles
from panelprep.session import cut_lineage

COL = "column_name"
VAL = "value"
N = "n"


def value_histogram(df: DataFrame, key: list[str], cols: list[str], dtype: str = "double") -> DataFrame:
    """Long histogram ``key..., column_name, value, n`` over non-null values."""
    long = df.select(*key, F.explode(F.array(*[
        F.struct(F.lit(c).alias(COL), F.col(c).cast(dtype).alias(VAL)) for c in cols
    ])).alias("_kv")).select(*key, "_kv.*")
    return long.where(F.col(VAL).isNotNull()).groupBy(*key, COL, VAL).agg(F.count(F.lit(1)).alias(N))


def _median(histogram: DataFrame, key: list[str]) -> DataFrame:
    return weighted_quantiles(histogram, [*key, COL], VAL, N, [0.5]).select(
        *key, COL, F.col("q")[0].alias("med"), "nv", (F.col("n_values") == 1).alias("constant"))


def medians(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """One row per ``key`` with the median of each column, as ``<col>__med``."""
    return wide(_median(value_histogram(df, key, cols), key), key, cols, ["med"])


def median_mad(df: DataFrame, key: list[str], cols: list[str]) -> DataFrame:
    """Per ``key`` and column: ``med`` (median), ``mad`` (median of |x - med|,
    no scale factor), ``nv`` (non-null count) and ``constant`` (one distinct
    value). Even counts average the two middle values. Entities without values
    are absent.
    """
    # Both medians are counted from the histogram, which is smaller than the rows.
    h = cut_lineage(value_histogram(df, key, cols))
    med = cut_lineage(_median(h, key))
    dev = h.join(med.select(*key, COL, "med"), [*key, COL]).select(*key, COL, N, F.abs(F.col(VAL) - F.col("med")).alias("dev"))
    mad = weighted_quantiles(dev, [*key, COL], "dev", N, [0.5]).select(*key, COL, F.col("q")[0].alias("mad"))
    return med.join(mad, [*key, COL])


def mode_summary(df: DataFrame, key: list[str], cols: list[str], dtype: str = "string",
                 median: bool = False) -> DataFrame:
    """Per ``key`` and column, over the values sharing the highest frequency:
    ``n_modes``, ``min_mode``, ``mean_modes`` (numbers only), with ``median`` also
    ``median_modes``, plus ``top_n`` (that frequency) and ``nv`` (non-null count).
    Entities without values are absent.
    """
    h = value_histogram(df, key, cols, dtype)
    top = h.groupBy(*key, COL).agg(F.max(N).alias("top_n"), F.sum(N).alias("nv"))
    modes = h.join(top, [*key, COL]).where(F.col(N) == F.col("top_n"))
    aggs = [F.count(F.lit(1)).cast("int").alias("n_modes"), F.min(VAL).alias("min_mode"),
            F.first("top_n").alias("top_n"), F.first("nv").alias("nv")]
    if dtype != "string":
        aggs.append(F.avg(VAL).alias("mean_modes"))
    out = modes.groupBy(*key, COL).agg(*aggs)
    if not median:
        return out
    once = modes.select(*key, COL, VAL, F.lit(1).alias("_once"))
    middle = weighted_quantiles(once, [*key, COL], VAL, "_once", [0.5])
    return out.join(middle.select(*key, COL, F.col("q")[0].alias("median_modes")), [*key, COL])


def wide(stats: DataFrame, key: list[str], cols: list[str], fields: list[str]) -> DataFrame:
    """One row per key with ``<col>__<field>`` columns, for a single join."""
    aggs = []
    for c in cols:
        for f in fields:
            aggs.append(F.max(F.when(F.col(COL) == c, F.col(f))).alias(f"{c}__{f}"))
    return stats.groupBy(*key).agg(*aggs)


def attach(df: DataFrame, stats: DataFrame, key: list[str], few: bool = False) -> DataFrame:
    """Left-join per-key statistics to rows. With ``few`` keys, the statistics are sent to
    all tasks and the rows stay where they are."""
    return df.join(F.broadcast(stats) if few else stats, key, "left")
