"""The whole corpus pipeline on a few documents made up for the test."""

import random

import corpus_pipeline
from panelprep.llm.bpe import decode_ids
from tests.llm.tables import ODD_TEXTS, documents, sentence
from tests.llm.test_near_dedup import shingle_set


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(12)
    good = [sentence(rng, 90) for _ in range(60)]
    leak = sentence(rng, 15)
    texts = good + [good[0] + " more", good[1], f"{sentence(rng, 60)} {leak} {sentence(rng, 20)}", f"{sentence(rng, 80)} jo@mail.example"] + ODD_TEXTS
    docs = documents(spark, texts)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("q1", leak)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, "token_ids"]
    rows = decode_ids(out).orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [*range(60), 63]
    assert [r.decoded for r in rows] == good + [texts[63].replace("jo@mail.example", "[EMAIL]")]


def test_near_copies_go_from_80_per_cent_on(spark):
    words = sentence(random.Random(3), 104).split()
    texts = [" ".join(words), " ".join(words[:30] + ["other"] + words[31:70] + ["new"] + words[71:])]
    a, b = map(shingle_set, texts)
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    assert [r.doc_id for r in corpus_pipeline.near_duplicates(spark, documents(spark, texts), "").collect()] == [0]
