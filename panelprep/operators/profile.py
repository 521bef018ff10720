"""Whole-table profiles: counts, descriptive statistics, audits, fences,
histograms, box plots and rank correlations.

Multi-column profiles unpivot the columns into ``(column_name, value)`` rows
and aggregate once, so one shuffle serves every column. Quantiles come from
value histograms (map-side combined), counted along a sorted scan that is split
over tasks; ``approx=True`` switches to ``percentile_approx`` sketches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelprep.functions.text import nan_to_null
from panelprep.operators.ordered import running_position, running_sums, weighted_quantiles
from panelprep.session import cut_lineage

COL = "column_name"
VAL = "value"


def _clean(df: DataFrame, c: str) -> Column:
    dt = df.schema[c].dataType.simpleString()
    return nan_to_null(F.col(c)) if dt in ("double", "float") else F.col(c)


def unpivot_values(df: DataFrame, cols: list[str], dtype: str = "double",
                   keep: list[str] | None = None) -> DataFrame:
    """Long rows ``keep..., column_name, value``; NaN becomes null."""
    keep = keep or []
    items = [F.struct(F.lit(c).alias(COL), _clean(df, c).cast(dtype).alias(VAL)) for c in cols]
    return df.select(*keep, F.explode(F.array(*items)).alias("_kv")).select(*keep, "_kv.*")


def table_profile(df: DataFrame) -> DataFrame:
    """Per column in table order: position, name, simple type, non-null count,
    plus the table's row and column counts on every row."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(_clean(df, c)).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    items = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                      F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                      F.col(f"_nn{i}").alias("non_null"))
             for i, c in enumerate(df.columns)]
    return one.select(F.explode(F.array(*items)).alias("_p"), "_rows").select(
        "_p.*", F.col("_rows").alias("n_rows"), F.lit(len(df.columns)).alias("n_columns"))


def null_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nulls per column; NaN counts as null, placeholders do not."""
    cols = cols or df.columns
    one = df.agg(*[F.count_if(_clean(df, c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    items = [F.struct(F.lit(c).alias(COL), F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)]
    return one.select(F.explode(F.array(*items)).alias("_p")).select("_p.*")


def _histogram(long: DataFrame, group: list[str]) -> DataFrame:
    return long.where(F.col(VAL).isNotNull()).groupBy(*group, VAL).agg(F.count(F.lit(1)).alias("_w"))


def quantile_table(long: DataFrame, probs: list[float], group: list[str] | None = None,
                   approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Per group: ``q`` array of linear-interpolation quantiles (position
    1 + p(n - 1)) plus count, min and max of the non-null values."""
    group = group or [COL]
    if approx:
        v = long.where(F.col(VAL).isNotNull())
        return v.groupBy(*group).agg(
            F.percentile_approx(VAL, probs, accuracy).cast("array<double>").alias("q"),
            F.count(VAL).alias("count"), F.min(VAL).alias("min"), F.max(VAL).alias("max"))
    # Finding ranges, writing them and counting each read the histogram.
    q = weighted_quantiles(cut_lineage(_histogram(long, group)), group, VAL, "_w", probs)
    return q.select(*group, "q", F.col("nv").alias("count"), "min", "max")


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per column."""
    long = unpivot_values(df, cols)
    moments = long.groupBy(COL).agg(
        F.count(VAL).alias("count"), F.avg(VAL).alias("mean"), F.stddev_samp(VAL).alias("std"))
    q = quantile_table(long, [0.25, 0.5, 0.75])
    names = df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)], f"{COL} string, _o int")
    out = names.join(moments, COL, "left").join(q.drop("count"), COL, "left")
    return out.select(
        COL, F.coalesce("count", F.lit(0)).alias("count"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min",
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"), "max")


def describe_categorical(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, distinct count, most frequent value (ties to the smallest) and
    its frequency, over non-null values compared as exact text."""
    h = _histogram(unpivot_values(df, cols, "string"), [COL])
    stats = h.groupBy(COL).agg(
        F.sum("_w").alias("count"), F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(VAL, F.struct(-F.col("_w"), F.col(VAL))).alias("top"), F.max("_w").alias("freq"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{COL} string")
    out = names.join(stats, COL, "left")
    return out.select(COL, F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"), "top",
                      F.col("freq").cast("long").alias("freq"))


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct values per column, null included as a value of its own."""
    return unpivot_values(df, cols, "string").distinct()


def distinct_count(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column (NaN counts as null). Each column is read
    and counted by itself, so a task never holds the values of several columns."""
    counts = [df.select(_clean(df, c).alias(VAL)).agg(F.count_distinct(VAL).alias("n_distinct")).select(F.lit(c).alias(COL), "n_distinct")
              for c in cols or df.columns]
    return reduce(DataFrame.unionByName, counts)


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency, share and rank (n descending, then value) of each non-null value.
    Ranks are counted along a split scan, so no task holds all values of a column."""
    h = cut_lineage(_histogram(unpivot_values(df, cols, "string"), [COL]).select(COL, VAL, F.col("_w").alias("n"), (-F.col("_w")).alias("_least")))
    totals = h.groupBy(COL).agg(F.sum("n").alias("_all"))  # one row a column
    return running_position(h, [COL], ["_least", VAL], "rank").join(F.broadcast(totals), COL).select(
        COL, VAL, "n", (F.col("n") / F.col("_all")).alias("share"), F.col("rank").cast("int"))


def column_repeats(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Nulls (NaN included), distinct values and repeated values of each column, all
    from one histogram."""
    cols = cols or df.columns
    text = lambda c: F.when(_clean(df, c) == 0, F.lit("0")).otherwise(_clean(df, c).cast("string")) if df.schema[c].dataType.simpleString() in ("double", "float") \
        else F.col(c).cast("string")
    long = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias(COL), text(c).alias(VAL)) for c in cols])).alias("_kv")).select("_kv.*")
    one = F.when(F.col(VAL).isNotNull(), 1)
    return long.groupBy(COL, VAL).agg(F.count("*").alias("_w")).groupBy(COL).agg(
        F.coalesce(F.sum(F.when(F.col(VAL).isNull(), F.col("_w"))), F.lit(0)).alias("nulls"), F.count(one).alias("n_distinct"),
        (F.coalesce(F.sum(one * F.col("_w")), F.lit(0)) - F.count(one)).alias("n_repeated"))


def non_digit_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct non-null texts that are not one or more digits from start to end."""
    long = unpivot_values(df, cols, "string")
    return long.where(F.col(VAL).isNotNull() & ~F.col(VAL).rlike(r"\A\p{Nd}+\z")).distinct()


def pattern_audit(df: DataFrame, patterns: dict[str, str], matching: bool = False) -> DataFrame:
    """Distinct non-null values that fail (or, with ``matching``, pass) a full
    match of the column's pattern."""
    found = []
    for c, p in patterns.items():
        ok = F.col(c).rlike(r"\A(?:" + p + r")\z")
        found.append(F.when(ok if matching else ~ok, F.struct(F.lit(c).alias(COL), F.col(c).cast("string").alias(VAL))))
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("_f")).select("_f.*").distinct()


def contains_audit(df: DataFrame, col: str, pattern: str, literal: bool = True) -> DataFrame:
    """Rows whose text contains the pattern anywhere, and rows that do not."""
    c = F.col(col)
    test = F.contains(c, F.lit(pattern)) if literal else c.rlike(pattern)
    return df.groupBy(test.alias("contains")).agg(F.count(F.lit(1)).alias("n_rows"))


def _row_digest(df: DataFrame) -> Column:
    """The same 32 bytes for rows that are equal in all columns, with 0 equal to -0."""
    floats = {c for c, t in df.dtypes if t in ("double", "float")}
    values = [(F.when(F.col(c) == 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) if c in floats else F.col(c)).alias(c) for c in df.columns]
    return F.unhex(F.sha2(F.to_json(F.struct(*values), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256))


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows, distinct rows (null equals null) and rows repeating an earlier one.

    Rows are compared by the SHA-256 digest of all their values, so tasks hold and pass on
    32 bytes a row however wide the table is."""
    groups = df.select(_row_digest(df).alias("_row")).groupBy("_row").agg(F.count(F.lit(1)).alias("_n"))
    one = groups.agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return one.select(F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
                      F.col("n_distinct").cast("long"),
                      (F.coalesce("n_rows", F.lit(0)) - F.col("n_distinct")).cast("long").alias("n_duplicates"))


def iqr_fences(df: DataFrame, cols: list[str], k: float = 1.5, approx: bool = False,
               dtypes: dict[str, Column] | None = None) -> DataFrame:
    """Min, q1, q3, the k-IQR fences and max per column."""
    src = df.withColumns(dtypes) if dtypes else df
    q = quantile_table(unpivot_values(src, cols), [0.25, 0.75], approx=approx)
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{COL} string")
    q = names.join(q, COL, "left")
    q1, q3 = F.col("q")[0], F.col("q")[1]
    return q.select(COL, F.col("min").cast("double").alias("min"), q1.alias("q1"), q3.alias("q3"),
                    (q1 - k * (q3 - q1)).alias("lower_fence"), (q3 + k * (q3 - q1)).alias("upper_fence"),
                    F.col("max").cast("double").alias("max"))


def upper_fences(df: DataFrame, cols: list[str], k: float = 1.5) -> dict[str, float | None]:
    """Table-wide upper fences as driver-side scalars (one small row per column)."""
    rows = iqr_fences(df, cols, k).select(COL, "upper_fence").collect()
    return {r[COL]: r["upper_fence"] for r in rows}


def histogram(df: DataFrame, cols: list[str], bins: int) -> DataFrame:
    """Equal-width bins from min to max; the last bin holds the max; empty
    bins included; all values in bin 1 when min = max."""
    long = unpivot_values(df, cols).where(F.col(VAL).isNotNull())
    bounds = long.groupBy(COL).agg(F.min(VAL).alias("_lo"), F.max(VAL).alias("_hi"))
    rng = F.col("_hi") - F.col("_lo")
    b = F.when(rng == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col(VAL) - F.col("_lo")) / rng * bins).cast("int") + 1, F.lit(bins)))
    # The bounds table has one row per column, so broadcasting it is bounded.
    counts = long.join(F.broadcast(bounds), COL).groupBy(COL, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = bounds.select(COL, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    step = rng / bins
    lower = F.when(rng == 0, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * step)
    upper = F.when(rng == 0, F.col("_lo")).when(F.col("bin") == bins, F.col("_hi")).otherwise(
        F.col("_lo") + F.col("bin") * step)
    return grid.join(counts, [COL, "bin"], "left").select(
        COL, F.col("bin").cast("int"), lower.alias("lower"), upper.alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def boxplot_stats(df: DataFrame, cols: list[str], k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (furthest values inside the fences) and counts of
    values strictly beyond each fence."""
    long = unpivot_values(df, cols).where(F.col(VAL).isNotNull())
    q = quantile_table(long, [0.25, 0.5, 0.75]).select(
        COL, F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    f = q.withColumns({"_lf": F.col("q1") - k * (F.col("q3") - F.col("q1")),
                       "_uf": F.col("q3") + k * (F.col("q3") - F.col("q1"))})
    v = F.col(VAL)
    stats = long.join(F.broadcast(f.select(COL, "_lf", "_uf")), COL).groupBy(COL).agg(
        F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"),
        F.count_if(v < F.col("_lf")).alias("n_low"), F.count_if(v > F.col("_uf")).alias("n_high"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], f"{COL} string")
    return names.join(q, COL, "left").join(stats, COL, "left").select(
        COL, "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.coalesce("n_low", F.lit(0)).alias("n_low"), F.coalesce("n_high", F.lit(0)).alias("n_high"))


def pair_density(df: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """2-D equal-width bin counts for each column pair (a before b), over
    rows where both are non-null; only non-empty cells."""
    cleaned = df.select(*[_clean(df, c).cast("double").alias(c) for c in cols])
    b = cleaned.agg(*[F.min(c).alias(f"_lo{i}") for i, c in enumerate(cols)],
                    *[F.max(c).alias(f"_hi{i}") for i, c in enumerate(cols)]).first()
    bin_cols = []
    for i, c in enumerate(cols):
        lo, hi = b[f"_lo{i}"], b[f"_hi{i}"]
        if lo is None:
            bin_cols.append(F.lit(None).cast("int"))
        elif hi == lo:
            bin_cols.append(F.when(F.col(c).isNotNull(), F.lit(1)))
        else:
            bin_cols.append(F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(hi - lo) * bins).cast("int") + 1,
                                    F.lit(bins)))
    pairs = [F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                      bin_cols[i].alias("bin_a"), bin_cols[j].alias("bin_b"))
             for i in range(len(cols)) for j in range(i + 1, len(cols))]
    cells = cleaned.select(F.explode(F.array(*pairs)).alias("_p")).select("_p.*")
    return (cells.where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
            .groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n")))


def centred_ranks(df: DataFrame, cols: list[str], partners: list[str]) -> DataFrame:
    """Rows ``column_name, value, n, rank, size`` for the distinct non-null values of ``cols``.

    The three arrays have an entry for all rows with a value, then one for those of them
    where each of ``partners`` isn't null either: how often the value occurs there, its
    average rank (ties share the mean of their positions) less the mean rank, and the
    number of rows. All columns and row sets are counted along one sorted scan.
    """
    sets = range(len(partners) + 1)
    there = [F.lit(True).alias("_w0"), *(F.col(c).isNotNull().alias(f"_w{i + 1}") for i, c in enumerate(partners))]
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias(COL), F.col(c).alias(VAL)) for c in cols])).alias("_kv")
    h = df.select(*there, cells).select("_kv.*", *[f"_w{i}" for i in sets]).where(F.col(VAL).isNotNull())
    h = cut_lineage(h.groupBy(COL, VAL).agg(*[F.count_if(f"_w{i}").alias(f"_w{i}") for i in sets]))
    sizes = h.groupBy(COL).agg(F.array(*[F.sum(f"_w{i}") for i in sets]).alias("size"))  # one row a column
    h = running_sums(h, [COL], [VAL], {f"_w{i}": f"_upto{i}" for i in sets}).join(F.broadcast(sizes), COL)
    ranks = [F.col(f"_upto{i}") - (F.col(f"_w{i}") - 1) / 2 - (F.col("size")[i] + 1) / 2 for i in sets]
    return h.select(COL, VAL, F.array(*[f"_w{i}" for i in sets]).alias("n"), F.array(*ranks).alias("rank"), "size")


def spearman_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rank correlation for every ordered column pair, self pairs included.

    Each pair uses the rows where both columns are non-null, ranked within
    those rows with average ranks for ties; rho is null for fewer than two
    rows or a constant rank set.
    """
    # Ranks and correlations both read the columns.
    d = cut_lineage(df.select(*[_clean(df, c).cast("double").alias(f"_x{i}") for i, c in enumerate(cols)]))
    names = d.columns
    nulls = d.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in names]).first()
    partners = [c for c in names if nulls[c]]
    # The row set of a pair, seen from the other column: all rows unless this one has nulls.
    within = [partners.index(c) + 1 if c in partners else 0 for c in names]
    ranks = cut_lineage(centred_ranks(d, names, partners))
    squares = [F.sum(F.col("n")[i] * F.col("rank")[i] * F.col("rank")[i]) for i in range(len(partners) + 1)]
    known = {r[COL]: r for r in ranks.groupBy(COL).agg(F.array(*squares).alias("squares"), F.first("size").alias("size")).collect()}
    for i, c in enumerate(names):
        # Adaptive execution splits a value that dominates the column.
        d = d.join(ranks.where(F.col(COL) == c).select(F.col(VAL).alias(c), F.col("rank").alias(f"_r{i}")), c, "left").drop(c)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    products = d.agg(*[F.sum(F.col(f"_r{i}")[within[j]] * F.col(f"_r{j}")[within[i]]).alias(f"_p{i}_{j}") for i, j in pairs]).first()
    rows = []
    for i, j in pairs:
        a, b = known.get(names[i]), known.get(names[j])
        n = a["size"][within[j]] if a and b else 0
        spread = a["squares"][within[j]] * b["squares"][within[i]] if n else 0
        rho = products[f"_p{i}_{j}"] / spread ** 0.5 if spread else None
        rows += [(cols[x], cols[y], rho, n) for x, y in {(i, j), (j, i)}]
    return df.sparkSession.createDataFrame(rows, "col_a string, col_b string, rho double, n bigint")
