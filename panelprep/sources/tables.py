"""Parquet readers for the panel's tables, by folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PANEL = "credit_months"
SKEWED = "credit_months_skewed"
RESENT = "credit_months_resent"
MASKS = "cell_masks"
CSV_LINES = "credit_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; Catalyst prunes columns and pushes filters
    into the parquet scan of whatever the caller selects."""
    return spark.read.parquet(table_path(data_dir, name))


def read_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PANEL)


def read_skewed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The panel with a third of its rows filed under one customer."""
    return read_table(spark, data_dir, SKEWED)


def read_resent(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESENT)


def read_masks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, MASKS)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CSV_LINES)
