"""How far the columns of one table have drifted from another: the population
stability index, over decile bins for numbers and single values for texts.

Both tables are reduced to value counts before anything is joined, so neither a
large group nor a frequent value has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelprep.operators.ordered import running_position
from panelprep.operators.profile import COL, VAL, unpivot_values
from panelprep.session import cut_lineage

BINS = 10
LEAST_SHARE = 0.0001


def bin_limits(df: DataFrame, cols: list[str], bins: int = BINS) -> DataFrame:
    """One row per column with ``limits``: the smallest values that at least 1, 2, ...
    of ``bins`` equal parts of the non-null values reach. Columns without values are absent."""
    values = unpivot_values(df, cols).where(F.col(VAL).isNotNull()).groupBy(COL, VAL).agg(F.count("*").alias("_n"))
    d = running_position(cut_lineage(values), [COL], [VAL], "_upto", weight="_n", total="_total")
    reached = [F.min(F.when(F.col("_upto") * bins >= F.col("_total") * i, F.col(VAL))) for i in range(1, bins)]
    return d.groupBy(COL).agg(F.array(*reached).alias("limits"))


def _bin_counts(df: DataFrame, group: list[str], numeric: list[str], texts: list[str], limits: DataFrame) -> DataFrame:
    """Rows per group, column and bin. ``bin`` is -1 for null; ``text`` tells texts apart."""
    numbers = unpivot_values(df, numeric, keep=group).groupBy(*group, COL, VAL).agg(F.count("*").alias("_n"))
    below = F.size(F.filter(F.coalesce("limits", F.array().cast("array<double>")), lambda limit: limit < F.col(VAL)))
    # One row of limits per column.
    numbers = numbers.join(F.broadcast(limits), COL, "left").select(
        *group, COL, F.when(F.col(VAL).isNull(), -1).otherwise(below).alias("bin"), F.lit("").alias("text"), "_n")
    words = unpivot_values(df, texts, "string", keep=group).select(
        *group, COL, F.when(F.col(VAL).isNull(), -1).otherwise(0).alias("bin"), F.coalesce(VAL, F.lit("")).alias("text"),
        F.lit(1).alias("_n"))
    return numbers.unionByName(words).groupBy(*group, COL, "bin", "text").agg(F.sum("_n").alias("n"))


def stability_index(df: DataFrame, base: DataFrame, group: str, numeric: list[str], texts: list[str]) -> DataFrame:
    """Per value of ``group`` in ``df`` and column: ``n_rows``, ``null_share`` and ``psi``
    against ``base``.

    ``psi`` sums (a - b) ln(a / b) over the bins, where a and b are a bin's shares of the
    rows of the group and of ``base``, raised to ``LEAST_SHARE`` if smaller. Null is a bin
    of its own. Groups are never null; an empty ``base`` has a share of 0 everywhere.
    """
    limits = cut_lineage(bin_limits(base, numeric))
    share = lambda n, total: F.greatest(F.coalesce(F.try_divide(F.col(n), F.col(total)), F.lit(0.0)), F.lit(LEAST_SHARE))
    gap = lambda a, b: (a - b) * F.log(a / b)
    least = F.lit(LEAST_SHARE)

    known = _bin_counts(base, [], numeric, texts, limits).withColumnRenamed("n", "_base")
    known = cut_lineage(known)
    totals = known.groupBy(COL).agg(F.sum("_base").alias("_all_base"), F.count("*").alias("_bins"))
    known = known.join(F.broadcast(totals), COL).withColumn("_b", share("_base", "_all_base"))
    # What a group without any row in the bins would add up to.
    absent = known.groupBy(COL).agg(F.sum(gap(least, F.col("_b"))).alias("_absent"), F.max("_bins").alias("_bins"))

    found = cut_lineage(_bin_counts(df, [group], numeric, texts, limits))
    sizes = found.groupBy(group, COL).agg(F.sum("n").alias("n_rows"))
    found = found.join(sizes, [group, COL]).join(known.select(COL, "bin", "text", "_b"), [COL, "bin", "text"], "left")
    a, b = share("n", "n_rows"), F.coalesce("_b", least)
    sums = found.groupBy(group, COL).agg(
        F.max("n_rows").alias("n_rows"), F.sum(F.when(F.col("bin") == -1, F.col("n")).otherwise(0)).alias("_nulls"),
        F.sum(gap(a, b)).alias("_met"), F.sum(gap(least, F.col("_b"))).alias("_instead"), F.count("_b").alias("_shared"))
    # Bins that the group lacks; exactly nothing where it has them all.
    rest = F.when(F.col("_shared") < F.col("_bins"), F.col("_absent") - F.coalesce("_instead", F.lit(0.0))).otherwise(0.0)
    return sums.join(F.broadcast(absent), COL, "left").select(
        group, COL, "n_rows", (F.col("_nulls") / F.col("n_rows")).alias("null_share"),
        (F.col("_met") + F.coalesce(rest, F.lit(0.0))).alias("psi"))
