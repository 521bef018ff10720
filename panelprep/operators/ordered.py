"""Order-dependent scans within entities that stay parallel on large entities.

Forward/backward fills, lags and running positions need the rows of an entity
in order. A plain ``Window.partitionBy(key)`` sends every row of an entity to
one task, so an entity holding a third of the table would serialize the job.

Here the rows are range-partitioned by key and order into *pieces*. Windows run
per piece and key. Only the first and the last entity of a piece can go on in
another one; for them a carry table passes values across the borders. It has at
most two rows a piece, so it is small enough to broadcast at any table size.
Every entity goes the same way, whatever its size, and null keys are an entity
like any other.

Range bounds come from a sample that may differ between two runs of one plan,
so the pieces are written once to the shared folder and read from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelprep.session import cut_lineage, write_run_table

PIECE = "_piece"


def in_pieces(df: DataFrame, key: list[str], order: list[str], partitions: int | None = None) -> DataFrame:
    """``df`` written in ranges of ``key`` and ``order``, with the number of the
    range in column ``_piece``. Scans over the result share its pieces, as long as
    neither key nor order changes. Without ``partitions`` Spark picks their size."""
    if PIECE in df.columns:
        return df
    cols = [F.col(c) for c in [*key, *order]]
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged = ranged.withColumn(PIECE, F.spark_partition_id())
    return df.sparkSession.read.parquet(write_run_table(ranged, "ordered_rows"))


def _join_small(d: DataFrame, small: DataFrame, key: list[str], how: str) -> DataFrame:
    """Joins a table of at most two rows a piece on piece and key; null keys meet."""
    small = small.withColumnsRenamed({c: f"_b_{c}" for c in [PIECE, *key]})
    same = F.col(PIECE) == F.col(f"_b_{PIECE}")
    for c in key:
        same &= F.col(c).eqNullSafe(F.col(f"_b_{c}"))
    return d.join(F.broadcast(small), same, how).drop(*[f"_b_{c}" for c in [PIECE, *key]])


def _border_rows(d: DataFrame, key: list[str]) -> DataFrame:
    """The rows of the first and the last entity of each piece."""
    if not key:
        return d
    ends = d.groupBy(PIECE).agg(F.array_distinct(F.array(F.min(F.struct(*key)), F.max(F.struct(*key)))).alias("_e"))
    return _join_small(d, ends.select(PIECE, F.explode("_e").alias("_e")).select(PIECE, "_e.*"), key, "left_semi")


def _border_sums(d: DataFrame, key: list[str], aggs: list[Column]) -> DataFrame:
    """``aggs`` for the first and the last entity of each piece, by piece and key."""
    return _border_rows(d, key).groupBy(PIECE, *key).agg(*aggs)


def _with_carry(d: DataFrame, carry: DataFrame, key: list[str]) -> DataFrame:
    """Rows dealt by piece and key, with the carried values. Dealing them here
    keeps an entity split even where ``d`` comes from a join on the key."""
    return _join_small(d.repartition(PIECE, *key), carry, key, "left")


def _done(out: DataFrame, df: DataFrame) -> DataFrame:
    return out if PIECE in df.columns else out.drop(PIECE)


def repair_in_order(df: DataFrame, key: list[str], order: list[str], fill: list[str], counters: tuple[str, ...] | list[str] = (), *,
                    backward: bool = True, partitions: int | None = None) -> DataFrame:
    """Repairs any number of columns in one pass over the ordered rows.

    In ``fill``, a null takes the nearest earlier non-null value of its entity in
    ``order``; with ``backward``, else the nearest later one. Observed values never
    change. In ``counters``, every value becomes ``m + (pos - p)``: ``pos`` numbers the
    entity's rows, ``m`` is its smallest value and ``p`` the first position that holds
    it. Entities without values stay null in both.
    """
    d = in_pieces(df, key, order, partitions)
    aggs = []
    for i, c in enumerate(fill):
        seen = F.when(F.col(c).isNotNull(), F.struct(*order, F.col(c).alias("v")))
        aggs += [F.max(seen).alias(f"_l{i}"), F.min(seen).alias(f"_f{i}")]
    rows = Window.partitionBy(PIECE, *key).orderBy(*order)
    before = rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    border, smallest = _border_rows(d, key), lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(F.col(c).alias("m"), F.col("_pos").alias("p"))))
    if counters:
        border = border.withColumn("_pos", F.row_number().over(rows).cast("long"))
        aggs += [F.count("*").alias("_n"), *(smallest(c).alias(f"_a{j}") for j, c in enumerate(counters))]
    carry = border.groupBy(PIECE, *key).agg(*aggs)

    pieces = Window.partitionBy(*key).orderBy(PIECE)
    earlier, later = pieces.rowsBetween(Window.unboundedPreceding, -1), pieces.rowsBetween(1, Window.unboundedFollowing)
    every = pieces.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kept = [c for i in range(len(fill)) for c in (
        F.last(F.col(f"_l{i}.v"), True).over(earlier).alias(f"_cf{i}"), F.first(F.col(f"_f{i}.v"), True).over(later).alias(f"_cb{i}"))]
    if counters:
        carry = carry.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        first = lambda j: F.when(F.col(f"_a{j}").isNotNull(), F.struct(F.col(f"_a{j}.m").alias("m"), (F.col(f"_a{j}.p") + F.col("_off")).alias("p")))
        kept += ["_off", *(F.min(first(j)).over(every).alias(f"_ca{j}") for j in range(len(counters)))]
    carry = carry.select(PIECE, *key, *kept)

    d = _with_carry(d, carry, key)
    new = {}
    for i, c in enumerate(fill):
        parts = [F.col(c), F.last(c, ignorenulls=True).over(before), F.col(f"_cf{i}")]
        if backward:
            parts += [F.first(c, ignorenulls=True).over(whole), F.col(f"_cb{i}")]
        new[c] = F.coalesce(*parts)
    if counters:
        d = d.withColumn("_pos", F.row_number().over(rows) + F.coalesce("_off", F.lit(0)))
    for j, c in enumerate(counters):
        anchor = F.coalesce(F.col(f"_ca{j}"), smallest(c).over(whole))
        new[c] = (anchor.m + (F.col("_pos") - anchor.p)).cast(df.schema[c].dataType)
    extra = [f"_c{x}{i}" for x in "fb" for i in range(len(fill))] + [f"_ca{j}" for j in range(len(counters))]
    return _done(d.withColumns(new).drop("_off", "_pos", *extra), df)


def fill_forward_backward(df: DataFrame, key: list[str], order: list[str], cols: list[str], *,
                          backward: bool = True, partitions: int | None = None) -> DataFrame:
    """A null takes the nearest earlier non-null value of its entity in
    ``order``; with ``backward``, else the nearest later one."""
    return repair_in_order(df, key, order, cols, backward=backward, partitions=partitions)


def previous_values(df: DataFrame, key: list[str], order: list[str], cols: list[str], *,
                    suffix: str = "_prev", partitions: int | None = None) -> DataFrame:
    """Add ``<col><suffix>``: the value of the previous row of the entity."""
    d = in_pieces(df, key, order, partitions)
    last = F.max(F.struct(*order, *[F.col(c).alias(f"_v{i}") for i, c in enumerate(cols)])).alias("_l")
    carry = _border_sums(d, key, [last]).select(
        PIECE, *key, F.lag("_l").over(Window.partitionBy(*key).orderBy(PIECE)).alias("_before"))
    d = _with_carry(d, carry, key)
    rows = Window.partitionBy(PIECE, *key).orderBy(*order)
    first = F.row_number().over(rows) == 1
    new = {c + suffix: F.when(first, F.col(f"_before._v{i}")).otherwise(F.lag(c).over(rows)) for i, c in enumerate(cols)}
    return _done(d.withColumns(new).drop("_before"), df)


def running_position(df: DataFrame, key: list[str], order: list[str], name: str = "pos", *,
                     weight: str | None = None, total: str | None = None,
                     partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of the row within its entity in ``order``.

    With ``weight``, the running sum of that column instead (inclusive). Rows
    that tie in ``order`` still get consecutive positions. ``total`` names a
    column for the entity's number of rows, or sum of weights.
    """
    d = in_pieces(df, key, order, partitions)
    wt = F.col(weight) if weight else F.lit(1)
    pieces = Window.partitionBy(*key)
    earlier = pieces.orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = _border_sums(d, key, [F.sum(wt).alias("_n")]).select(
        PIECE, *key, F.sum("_n").over(earlier).alias("_off"), F.sum("_n").over(pieces).alias("_all"))
    d = _with_carry(d, carry, key)
    rows = Window.partitionBy(PIECE, *key).orderBy(*order)
    local = F.sum(wt).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    new = {name: (local + F.coalesce("_off", F.lit(0))).cast("long")}
    if total:
        whole = F.sum(wt).over(rows.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        new[total] = F.coalesce("_all", whole).cast("long")
    return _done(d.withColumns(new).drop("_off", "_all"), df)


def running_sums(df: DataFrame, key: list[str], order: list[str], sums: dict[str, str], *,
                 partitions: int | None = None) -> DataFrame:
    """For each column in ``sums``, add its running sum within the entity in ``order``
    (inclusive) under the given name. One pass serves all columns; they hold no nulls."""
    d = in_pieces(df, key, order, partitions)
    earlier = Window.partitionBy(*key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    carry = _border_sums(d, key, [F.sum(c).alias(f"_s{i}") for i, c in enumerate(sums)]).select(
        PIECE, *key, *[F.sum(f"_s{i}").over(earlier).alias(f"_off{i}") for i in range(len(sums))])
    d = _with_carry(d, carry, key)
    before = Window.partitionBy(PIECE, *key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    new = {name: F.sum(c).over(before) + F.coalesce(f"_off{i}", F.lit(0)) for i, (c, name) in enumerate(sums.items())}
    return _done(d.withColumns(new).drop(*[f"_off{i}" for i in range(len(sums))]), df)


def weighted_quantiles(histogram: DataFrame, group: list[str], value: str, weight: str, probs: list[float]) -> DataFrame:
    """Exact quantiles of the values that ``histogram`` counts, one row per group.

    ``q`` holds the linear interpolation at position 1 + p(n - 1) for each
    probability, ``nv`` the sum of weights, ``n_values`` the number of histogram
    rows, ``min`` and ``max`` the extremes. Values are counted along a split scan,
    so no task holds all values of a group.
    """
    d = running_position(histogram, group, [value], "_upto", weight=weight, total="_total")
    aggs = []
    for i, p in enumerate(probs):
        at = F.lit(float(p)) * (F.col("_total") - 1)
        aggs += [F.min(F.when(F.col("_upto") > F.floor(at), F.col(value))).cast("double").alias(f"_lo{i}"),
                 F.min(F.when(F.col("_upto") > F.ceil(at), F.col(value))).cast("double").alias(f"_hi{i}")]
    found = d.groupBy(*group).agg(*aggs, F.max("_total").alias("nv"), F.count(F.lit(1)).alias("n_values"),
                                  F.min(value).alias("min"), F.max(value).alias("max"))
    q = []
    for i, p in enumerate(probs):
        at, lo, hi = F.lit(float(p)) * (F.col("nv") - 1), F.col(f"_lo{i}"), F.col(f"_hi{i}")
        q.append(F.when(lo == hi, lo).otherwise((F.ceil(at) - at) * lo + (at - F.floor(at)) * hi))
    return found.select(*group, F.array(*q).alias("q"), "nv", "n_values", "min", "max")


def global_position(df: DataFrame, order: list[Column | str], name: str = "position", *,
                    weight: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in a total sort, or with
    ``weight`` the running sum of that column in the sort (inclusive).

    The rows are range-partitioned on ``order`` (ties land in one partition),
    numbered within each partition, and shifted by the totals of earlier
    partitions, taken from a table with one row per partition. No step puts
    all rows in one task.

    The partitioned rows are read twice (totals and numbering), and range
    bounds come from a sample whose rows depend on arrival order, so they are
    checkpointed once: both reads then see the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    wt = F.col(weight) if weight else F.lit(1)
    d = cut_lineage(df.repartitionByRange(n, *cols).withColumn("_rp", F.spark_partition_id()))
    counts = d.groupBy("_rp").agg(F.sum(wt).alias("_c"))
    offs = counts.select("_rp", F.coalesce(F.sum("_c").over(
        Window.orderBy("_rp").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"))
    w = Window.partitionBy("_rp").orderBy(*cols)
    local = (F.sum(wt).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
             if weight else F.row_number().over(w))
    # One row per partition, so the broadcast size is bounded by ``n``.
    out = d.join(F.broadcast(offs), "_rp").withColumn(name, (F.col("_off") + local).cast("long"))
    return out.drop("_rp", "_off")
