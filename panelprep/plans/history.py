"""The panel over time: every version of its rows, and a clean panel that follows
late corrections without cleaning all of it again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from panelprep.plans import common as cm
from panelprep.plans.cleaning import QUICK_COLUMNS, clean_quick_frame
from panelprep.schema import PANEL_COLUMNS
from panelprep.session import cut_lineage, write_output, write_run_table
from panelprep.sources.tables import read_panel, read_resent

SENT = "sent_at"


def row_history(panel: DataFrame, resent: DataFrame) -> DataFrame:
    """All versions of each ID with ``version`` (from 1), ``valid_from`` and ``valid_to``.

    The panel's own rows have no ``valid_from``, the latest versions no ``valid_to``.
    Of versions sent at the same time the greatest counts, and one that repeats the
    version before it adds nothing. Rows without an ID are versions of one row."""
    every = panel.select(*PANEL_COLUMNS, F.lit(None).cast("timestamp").alias(SENT)).unionByName(resent.select(*PANEL_COLUMNS, SENT))
    content = F.struct(*PANEL_COLUMNS)
    # Rows are brought together by ID once; that serves the greatest version of each time and the order in time.
    versions = every.repartition("ID").groupBy("ID", SENT).agg(F.max(content).alias("_row"))
    in_time = Window.partitionBy("ID").orderBy(F.asc_nulls_first(SENT))
    changes = (versions.withColumn("_before", F.lag("_row").over(in_time))
               .where(F.col("_before").isNull() | (F.col("_row") != F.col("_before"))))
    return (changes.withColumns({"version": F.row_number().over(in_time), "valid_to": F.lead(SENT).over(in_time)})
            .select("_row.*", "version", F.col(SENT).alias("valid_from"), "valid_to"))


def panel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel's history with its re-sent rows, written as a table."""
    history = row_history(read_panel(spark, data_dir), read_resent(spark, data_dir))
    return spark.read.parquet(write_output(history, "panel_history", data_dir))


def before_and_after(panel: DataFrame, resent: DataFrame) -> DataFrame:
    """One row per ID: ``old``, its row in the panel, and ``new``, its latest version.
    Re-sent rows are newer than the panel's; the greatest of equally late ones counts."""
    every = (panel.select(*PANEL_COLUMNS, F.lit(None).cast("timestamp").alias(SENT), F.lit(False).alias("_late"))
             .unionByName(resent.select(*PANEL_COLUMNS, SENT, F.lit(True).alias("_late"))))
    content = F.struct(*PANEL_COLUMNS)
    # Each row moves once; sums made before the move would hold a panel row twice, as old and as new.
    return every.repartition("ID").groupBy("ID").agg(
        F.max(F.when(~F.col("_late"), content)).alias("old"),
        F.max(F.struct("_late", SENT, content.alias("row"))).alias("_new")).select("old", F.col("_new.row").alias("new"))


def clean_rows(rows: DataFrame) -> DataFrame:
    """The quick clean in order of ``row_id``, then ID, with the customer in front."""
    return clean_quick_frame(rows.withColumn("_id", F.col("ID")), order=[*cm.FILE_ORDER, "_id"], keep=cm.CUSTOMER_KEY)


def refresh_clean(cleaned: DataFrame, versions: DataFrame) -> DataFrame:
    """``cleaned`` (see :func:`clean_rows`) brought up to date with ``versions`` (see
    :func:`before_and_after`). Customers that gained, lost or changed a row are cleaned
    anew from all their rows; those of all others are kept as they are."""
    customer, = cm.CUSTOMER_KEY
    changed = versions.where(~F.col("old").eqNullSafe(F.col("new")))
    touched = cut_lineage(changed.select(F.explode(F.array(
        *(F.struct(F.col(v).isNotNull().alias("there"), F.col(f"{v}.{customer}").alias("touched")) for v in ("old", "new")))).alias("_c"))
        .where("_c.there").select("_c.touched").distinct())
    same = lambda rows: rows[customer].eqNullSafe(touched["touched"])
    latest = versions.select("new.*")
    anew = clean_rows(latest.join(touched, same(latest), "left_semi"))
    return cleaned.join(touched, same(cleaned), "left_anti").unionByName(anew)


def refresh_clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quick-cleaned panel after its late corrections, written as a table."""
    # Written by column, most rows take little more room as old and new than once.
    versions = spark.read.parquet(write_run_table(before_and_after(read_panel(spark, data_dir), read_resent(spark, data_dir)), "row_versions"))
    cleaned = cut_lineage(clean_rows(versions.where("old IS NOT NULL").select("old.*")))
    fresh = refresh_clean(cleaned, versions).select(*(name for name, _ in QUICK_COLUMNS))
    return spark.read.parquet(write_output(fresh, "refresh_clean_panel", data_dir))
