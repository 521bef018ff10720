"""From raw documents to token ids, in stages that each read what the last one kept.

``run`` applies all stages to the ``documents`` of a data folder. Each stage takes
(spark, docs, data_dir) and returns a DataFrame; its result is written before the
next one starts, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelprep.llm.bpe import encode_texts
from panelprep.llm.decontaminate import drop_leaked
from panelprep.llm.near_dedup import drop_near_duplicates
from panelprep.llm.personal_data import personal_codes, redact_personal_data
from panelprep.llm.quality_rules import keep_good_texts
from panelprep.session import write_run_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are too short, repeat themselves or are unlike their source."""
    return keep_good_texts(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of texts that are
    similar by 80 per cent or more."""
    return drop_near_duplicates(docs, similar=80)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain a passage of the benchmark."""
    return drop_leaked(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return redact_personal_data(docs, personal_codes(docs))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds each text's token ids, four bytes an id."""
    return encode_texts(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_leaks", benchmark_leaks),
    ("personal_data", personal_data),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = spark.read.parquet(write_run_table(stage(spark, docs, data_dir), f"corpus_{name}"))
    return docs
