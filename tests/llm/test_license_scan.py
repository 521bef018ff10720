"""Licence names against a plain search, and notices by their templates."""

from panelprep.llm.license_scan import NAMES, TEMPLATES, scan_licenses
from tests.llm.tables import ODD_TEXTS, documents
from tests.llm.test_decontaminate import words


def scan(spark, texts):
    templates = spark.createDataFrame(TEMPLATES, "label string, text string, phrase string")
    return scan_licenses(documents(spark, texts), templates).orderBy("doc_id").collect()


def test_names_stand_where_their_words_do(spark):
    texts = ODD_TEXTS + ["MIT-License, the mit license", "mit, mit license", "GNU General\nPublic License v3", "apache  LICENSE mit", "public license"]
    for text, row in zip(texts, scan(spark, texts), strict=True):
        found = [(i, label) for i in range(len(words(text))) for name, label in NAMES.items() if words(text)[i:i + len(name.split())] == name.split()]
        assert (row.n_words, [tuple(p) for p in row.places]) == (len(words(text)), found)


def test_notices_need_their_words_in_place_and_the_key_phrase(spark):
    notices = [text for _, text, _ in TEMPLATES]
    shuffled = " ".join(sorted(notices[0].split()))
    rows = scan(spark, [f"Some code. {text}. More of it." for text in notices] + [shuffled, "nothing here"])
    assert [r.template_labels for r in rows] == [[label] for label, _, _ in TEMPLATES] + [[], []]
    assert scan(spark, []) == []
