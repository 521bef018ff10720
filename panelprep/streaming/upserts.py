"""An upsert table fed by ``foreachBatch``.

Each micro-batch appends its changed rows under ``batch_id=<n>``, in a
folder of its own attempt, through Spark's commit protocol (files appear
only when the write commits). A batch replayed after a stop writes the same
rows again, so readers reduce to one row per key: the row of the highest
batch. Nothing is ever deleted, which keeps restarts safe.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_writer(table_dir: str):
    """A ``foreachBatch`` function appending each batch's rows to the table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{table_dir}/{BATCH}={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def read_latest(spark: SparkSession, table_dir: str, key: list[str], columns: list[str]) -> DataFrame:
    """One row per key: the version written by the highest batch."""
    d = spark.read.option("basePath", table_dir).parquet(f"{table_dir}/{BATCH}=*/attempt=*")
    best = F.max(F.struct(F.col(BATCH), *[F.col(c) for c in columns if c not in key])).alias("_v")
    return d.groupBy(*key).agg(best).select(*key, *[F.col(f"_v.{c}").alias(c) for c in columns if c not in key])
