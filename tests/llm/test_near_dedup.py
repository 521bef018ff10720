"""Groups of similar texts against a comparison of all pairs."""

import random

from panelprep.llm.near_dedup import drop_near_duplicates, near_duplicates
from tests.llm.tables import ODD_TEXTS, documents, sentence


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def by_hand(texts, similar=85):
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= similar * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), group[i], group[i] == i) for i, s in enumerate(sets)]


def made_up():
    """Chains of texts in which each differs from the one before by a word or two."""
    rng = random.Random(9)
    texts = list(ODD_TEXTS)
    for _ in range(12):
        words = sentence(rng, rng.choice([4, 60, 90, 150])).split()
        for _ in range(8):
            texts.append(" ".join(words))
            for _ in range(rng.choice([0, 1, 1, 2])):
                words[rng.randrange(len(words))] = rng.choice(["new", "other", "CHANGED"])
    rng.shuffle(texts)
    return texts


def test_groups_equal_those_of_all_pairs(spark):
    texts = made_up()
    rows = near_duplicates(documents(spark, texts)).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, rows)) == by_hand(texts)


def test_the_limit_can_be_lower(spark):
    texts = made_up()
    assert by_hand(texts, 80) != by_hand(texts)
    rows = near_duplicates(documents(spark, texts), similar=80).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert sorted(map(tuple, rows)) == by_hand(texts, 80)


def test_one_row_of_each_group_stays(spark):
    texts = made_up()
    docs = documents(spark, texts)
    kept = drop_near_duplicates(docs.union(docs))  # every row twice
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, _, _, stays in by_hand(texts) if stays]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_rows_without_ids(spark):
    text = sentence(random.Random(1), 40)
    rows = near_duplicates(documents(spark, [text, text, None], [None, 7, None])).collect()
    assert sorted((r.n_shingles, r.component_id or -1, r.kept) for r in rows) == [(0, -1, True), (36, 7, False), (36, 7, True)]
