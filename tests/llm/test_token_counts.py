"""Totals kept by deltas against a count from scratch."""

from pyspark.sql import functions as F

from panelprep.llm.bpe import encode_texts
from panelprep.llm.token_counts import TokenLedger, document_tokens
from tests.llm.tables import documents

CHANGES = "source string, lang string, tokenizer string, old_tokens long, new_tokens long"


def test_batches_count_once_and_add_up(spark, tmp_path):
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    batch = lambda *rows: spark.createDataFrame(rows, CHANGES)
    totals = lambda: {tuple(r)[:3]: (r.n_texts, r.n_tokens) for r in ledger.totals().collect()}
    assert totals() == {}
    load = batch(("web", "en", "v1", None, 10), ("web", "en", "v1", None, 10), ("web", None, "v1", None, 5), ("books", "de", "v1", None, 0))
    assert ledger.commit("load", load)
    assert not ledger.commit("load", load)
    assert totals() == {("web", "en", "v1"): (2, 20), ("web", None, "v1"): (1, 5), ("books", "de", "v1"): (1, 0)}
    assert ledger.commit("changes", batch(("web", "en", "v1", 10, 12), ("web", None, "v1", 5, None), ("web", "en", "v2", None, 9)))
    assert ledger.commit("nothing", batch())
    assert TokenLedger(spark, f"{tmp_path}/ledger").totals().count() == 3
    assert totals() == {("web", "en", "v1"): (2, 22), ("web", "en", "v2"): (1, 9), ("books", "de", "v1"): (1, 0)}


def test_any_name_counts_and_stopped_writers_leave_nothing(spark, tmp_path):
    ledger = TokenLedger(spark, f"{tmp_path}/ledger")
    one = spark.createDataFrame([("web", "en", "v1", None, 7)], CHANGES)
    names = ["_a", ".b", "a/b", "c d%20", "é" * 300]
    assert all(ledger.commit(name, one) for name in names)
    assert not any(ledger.commit(name, one) for name in names)
    # A writer that stopped before its batch counted: sums and an unfinished file, but no commit.
    one.selectExpr("source", "lang", "tokenizer", "1L AS n_texts", "7L AS n_tokens").write.parquet(f"{tmp_path}/ledger/sums/run=stopped")
    (tmp_path / "ledger" / "pending" / "stopped").write_text("")
    assert [(r.n_texts, r.n_tokens) for r in ledger.totals().collect()] == [(5, 35)]


def test_repeated_rows_and_empty_tables(spark, tmp_path):
    docs = documents(spark, ["some words", "some words", "other"]).withColumn("doc_id", F.when(F.col("doc_id") > 0, F.col("doc_id")))
    docs.unionByName(docs).write.parquet(f"{tmp_path}/all/documents.parquet")
    docs.where("false").write.parquet(f"{tmp_path}/none/documents.parquet")
    row, = document_tokens(spark, f"{tmp_path}/all").collect()
    assert (row.n_texts, row.n_unique_texts) == (6, 2)
    assert document_tokens(spark, f"{tmp_path}/none").count() == 0


def test_copies_count_in_the_totals(spark, tmp_path):
    texts = ["some words", "some words", "é other words", "some words", None, ""]
    docs = documents(spark, texts).withColumns({
        "source": F.when(F.col("doc_id") == 3, "mirror").otherwise(F.col("source")),
        "lang": F.when(F.col("doc_id") == 2, None).otherwise(F.col("lang"))})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    a, other = (len(r.token_ids) // 4 for r in encode_texts(docs).where("doc_id IN (0, 2)").orderBy("doc_id").collect())
    rows = document_tokens(spark, str(tmp_path)).drop("tokenizer").collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in rows} == {
        ("web", "en"): (3, 2 * a, 2, a), ("web", None): (1, other, 1, other), ("mirror", "en"): (1, a, 0, 0)}
