"""Text counts against plain loops, and the robust verdict on planted junk."""

import random
import re

from panelprep.llm.quality_rules import count_texts, judge_texts, keep_good_texts, usual_texts, with_text_counts
from tests.llm.tables import ODD_TEXTS, documents, sentence

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_equal_plain_loops(spark):
    rng = random.Random(8)
    texts = ODD_TEXTS + ["a a a", "a a a a", "x\nx\n\n \nx", "é\x0b日\x0c# *$\u00a0z"]
    texts += ["".join(rng.choice(["a ", "b ", "c ", "\n", "#", "é", "\t"]) for _ in range(rng.randrange(60))) for _ in range(100)]
    rows = with_text_counts(documents(spark, texts)).orderBy("doc_id").select(*COUNTS).collect()
    assert list(map(tuple, rows)) == [by_hand(t) for t in texts]


def test_junk_goes_and_usual_texts_stay(spark):
    rng = random.Random(1)
    usual = [sentence(rng, rng.randrange(60, 200)) for _ in range(300)]
    junk = [" ".join(rng.choice("#*$%&|<>") * 3 + w for w in sentence(rng, 80).split()) for _ in range(60)]
    docs = documents(spark, ODD_TEXTS + usual + junk)
    kept = keep_good_texts(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(ODD_TEXTS), len(ODD_TEXTS) + len(usual)))


def test_repetition_alone_can_reject(spark):
    rng = random.Random(3)
    usual = [sentence(rng, rng.randrange(60, 200)) for _ in range(300)]
    twice = [f"{sentence(rng, 60)} {' '.join([sentence(rng, n)] * 2)}" for n in (8, 25)]  # 21 and 45 per cent repeated
    docs = documents(spark, usual + twice)
    assert sorted(r.doc_id for r in keep_good_texts(docs).collect()) == list(range(301))


def test_few_rows_without_language_or_source(spark):
    docs = documents(spark, [sentence(random.Random(2), 70), None]).drop("lang", "source")
    docs = docs.selectExpr("*", "cast(null as string) lang", "cast(null as string) source")
    counted = count_texts(docs)
    assert [r.kept for r in judge_texts(counted, usual_texts(counted)).orderBy("doc_id").collect()] == [True, False]
    assert keep_good_texts(docs.limit(0)).count() == 0
