"""Streaming jobs: running quality counts per month, and the latest version
of every re-sent panel row.

Both read their table as a file stream, keep running state in Spark's state
store (aggregations in update mode), write each batch's changed rows to an
upsert table and checkpoint progress, so a restart resumes where it stopped
without lost or doubled rows. Run with ``availableNow`` they process what
has arrived and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.schema import PANEL_SCHEMA, PLACEHOLDERS
from panelprep.session import job_dir, path_token
from panelprep.sources.tables import PANEL, RESENT, table_path
from panelprep.streaming.upserts import batch_writer, read_latest

QUALITY_COLUMNS = ["n_rows", "null_salary", "occupation_placeholder", "mix_placeholder", "behaviour_placeholder"]
RESENT_COLUMNS = ["row_id", "ID", "Customer_ID", "Month", "Annual_Income", "Monthly_Inhand_Salary",
                  "Monthly_Balance", "Credit_Score", "sent_at"]
# New files are taken together up to this many bytes, so many small files need few batches.
BATCH_SIZE = 2**30


def month_quality(rows: DataFrame) -> DataFrame:
    """Running counts per month name (works on static and streaming frames)."""
    sal = F.col("Monthly_Inhand_Salary")
    return rows.groupBy("Month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(sal.isNull() | F.isnan(sal)).alias("null_salary"),
        F.count_if(F.col("Occupation") == PLACEHOLDERS["Occupation"]).alias("occupation_placeholder"),
        F.count_if(F.col("Credit_Mix") == PLACEHOLDERS["Credit_Mix"]).alias("mix_placeholder"),
        F.count_if(F.col("Payment_Behaviour") == PLACEHOLDERS["Payment_Behaviour"]).alias("behaviour_placeholder"))


def latest_per_id(versions: DataFrame, columns: list[str]) -> DataFrame:
    """Per ID the version with the greatest ``sent_at``; an older version
    never wins however late it comes (works on static and streaming frames)."""
    rest = [c for c in columns if c not in ("ID", "sent_at")]
    best = F.max(F.struct(F.col("sent_at"), *[F.col(c) for c in rest])).alias("_v")
    return versions.groupBy("ID").agg(best).select("ID", "_v.sent_at", *[f"_v.{c}" for c in rest])


def stream_table(spark: SparkSession, data_dir: str, name: str, schema, files_per_trigger: int | None) -> DataFrame:
    """A table of the folder as a file stream. A table may be one parquet
    file or a folder of part files; new files arriving there are picked up.
    A batch takes ``files_per_trigger`` files, or files of up to ``BATCH_SIZE`` bytes."""
    import os
    path = table_path(data_dir, name)
    limit = ("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else ("maxBytesPerTrigger", BATCH_SIZE)
    reader = spark.readStream.schema(schema).option(*limit)
    if os.path.isdir(path) or "://" in path:
        return reader.parquet(path)
    # A single file: stream the folder, keeping only that file's name.
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _run(spark: SparkSession, name: str, data_dir: str, source: DataFrame, transform):
    base = f"{job_dir(spark, name)}/{path_token(data_dir)}"
    q = (transform(source).writeStream.outputMode("update")
         .option("checkpointLocation", f"{base}/checkpoint")
         .foreachBatch(batch_writer(f"{base}/table"))
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return f"{base}/table"


def stream_month_quality(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Panel rows read as a stream; running data-quality counts per month."""
    src = stream_table(spark, data_dir, PANEL, PANEL_SCHEMA, files_per_trigger)
    table = _run(spark, "stream_month_quality", data_dir, src, month_quality)
    return read_latest(spark, table, ["Month"], ["Month", *QUALITY_COLUMNS]).select("Month", *QUALITY_COLUMNS)


def stream_resent_latest(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Late corrected copies read as a stream; the latest version per ID,
    written to a table as upserts by ID."""
    schema = spark.read.parquet(table_path(data_dir, RESENT)).schema
    src = stream_table(spark, data_dir, RESENT, schema, files_per_trigger)
    table = _run(spark, "stream_resent_latest", data_dir, src,
                 lambda d: latest_per_id(d, RESENT_COLUMNS))
    return read_latest(spark, table, ["ID"], RESENT_COLUMNS).select(*RESENT_COLUMNS)
