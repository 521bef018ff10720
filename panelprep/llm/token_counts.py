"""Token totals by source, language and tokenizer, kept up to date by deltas.

A batch of changes is reduced to signed sums and added to the totals; nothing that
was counted before is read again. Inserts add a text and its tokens, deletes take
them back, revisions add the difference of two counts. A batch has a name and
counts once, however often it is committed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelprep.llm.bpe import MULTI_RANKS, encode_texts
from panelprep.session import cut_lineage, run_dir

GROUP = ("source", "lang", "tokenizer")


def signed_sums(changes: DataFrame) -> DataFrame:
    """``n_texts`` and ``n_tokens`` that ``changes`` add to each group. ``old_tokens``
    is null for inserts, ``new_tokens`` for deletes; a text that moves to another
    group is a delete and an insert. Null sources and languages are groups too."""
    there = lambda c: F.col(c).isNotNull().cast("long")
    return changes.groupBy(*GROUP).agg(
        F.sum(there("new_tokens") - there("old_tokens")).alias("n_texts"),
        F.sum(F.coalesce("new_tokens", F.lit(0)) - F.coalesce("old_tokens", F.lit(0))).cast("long").alias("n_tokens"))


class TokenLedger:
    """Committed batches in a shared folder.

    Sums are first written to a folder of their own. The batch counts from the
    moment a small file for its name appears, which says where they are. That file is
    finished elsewhere and then renamed, and a rename never replaces an earlier one. So
    a batch that is sent again, or by two writers at once, counts once; what a stopped
    writer left is never read and doesn't stand in the way of the next try."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _file(self, name: str):
        path = self._hadoop.Path(f"{self.path}/{name}")
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Adds ``changes`` under the name ``batch``, which may hold any characters;
        false if it was there already."""
        files, marker = self._file(f"commits/{hashlib.sha256(batch.encode()).hexdigest()}")
        if files.exists(marker):
            return False
        run = f"r{uuid.uuid4().hex}"
        signed_sums(changes).write.parquet(f"{self.path}/sums/run={run}")
        _, pending = self._file(f"pending/{run}")
        out = files.create(pending, False)
        out.write(bytearray(run.encode()))
        out.close()
        files.mkdirs(marker.getParent())
        context = self._hadoop.FileContext.getFileContext(
            files.getUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        no_options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        try:
            context.rename(pending, marker, no_options)
        except Exception:
            if files.exists(marker):  # another writer was faster
                return False
            raise
        return True

    def totals(self) -> DataFrame:
        """Current totals; groups without texts are left out."""
        files, commits = self._file("commits")
        columns = "source string, lang string, tokenizer string, n_texts long, n_tokens long"
        if not files.exists(commits):
            return self.spark.createDataFrame([], columns)
        committed = self.spark.read.text(commits.toString()).withColumnRenamed("value", "run")
        return (self.spark.read.schema(f"{columns}, run string").parquet(f"{self.path}/sums").join(committed, "run", "left_semi")
                .groupBy(*GROUP).agg(F.sum("n_texts").alias("n_texts"), F.sum("n_tokens").alias("n_tokens")).where("n_texts != 0"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of all documents, and in ``n_unique_texts`` and
    ``n_unique_tokens`` those without exact copies.

    Texts are first counted with a token a byte, the most they can have, and revised
    once they are encoded. Then all but the one with the smallest id (ties: the first
    source and language) are taken back of each text, which only the unique totals show.
    Repeated rows count each time in the totals and once in the unique ones; null texts
    aren't counted, and a table without texts has no totals."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "lang", "text")
    counted = cut_lineage(encode_texts(docs).select(
        "doc_id", "source", "lang", F.lit(MULTI_RANKS).alias("tokenizer"), F.sha2("text", 256).alias("digest"),
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.when(F.col("text").isNotNull(), F.coalesce(F.octet_length("token_ids") / 4, F.lit(0))).cast("long").alias("n")))
    ledger = TokenLedger(spark, run_dir(spark, "token_counts"))
    none = F.lit(None).cast("long")
    ledger.commit("load", counted.select(*GROUP, none.alias("old_tokens"), F.col("n_bytes").alias("new_tokens")))
    ledger.commit("encoded", counted.select(*GROUP, F.col("n_bytes").alias("old_tokens"), F.col("n").alias("new_tokens")))
    every = cut_lineage(ledger.totals())
    # All texts are taken back and one of each is added again, so copies never meet in one task.
    first = (counted.where("digest IS NOT NULL").groupBy("digest").agg(F.min(F.struct("doc_id", *GROUP, "n")).alias("_first"))
             .select("_first.*"))
    ledger.commit("copies", counted.select(*GROUP, F.col("n").alias("old_tokens"), none.alias("new_tokens")).unionByName(
        first.select(*GROUP, none.alias("old_tokens"), F.col("n").alias("new_tokens"))))
    unique = ledger.totals().withColumnsRenamed({"n_texts": "n_unique_texts", "n_tokens": "n_unique_tokens"})
    same = [F.col(f"e.{c}").eqNullSafe(F.col(f"u.{c}")) for c in GROUP]
    return every.alias("e").join(unique.alias("u"), same, "left").select(
        "e.*", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("n_unique_texts", "n_unique_tokens")))
