"""Benchmark passages against a search that tries every window at every place."""

import random
import re

from panelprep.llm.decontaminate import WINDOW, drop_leaked, find_leaks
from tests.llm.tables import ODD_TEXTS, documents, sentence

ITEMS = "item_id string, text string"


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(text, items):
    """Words inside occurring windows, and the items they come from."""
    text, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        length = min(len(item), WINDOW)
        windows = {tuple(item[i:i + length]) for i in range(len(item) - length + 1)} if item else set()
        for i in range(len(text) - length + 1):
            if tuple(text[i:i + length]) in windows:
                hit |= set(range(i, i + length))
                found.add(name or "")
    return len(text), len(hit), sorted(found)


def made_up():
    rng = random.Random(5)
    items = [(f"q{i}", sentence(rng, rng.choice([3, 9, 10, 11, 40]))) for i in range(12)]
    items += [("again", items[0][1]), ("empty", ""), ("null", None), (None, "an item without any id"), ("same", "ka ka " * 8)]
    texts = ODD_TEXTS + ["ka " * 30, "An item, WITHOUT any-id!"]
    for i in range(40):
        item = words(items[i % 12][1])
        a, b = sorted((rng.randrange(len(item) + 1), rng.randrange(len(item) + 1)))
        texts.append(f"{sentence(rng, 30)} {' '.join(item[a:b])}, {sentence(rng, 5)} {' '.join(item).upper()[:rng.randrange(400)]}")
    return texts, items


def test_hits_equal_a_full_search(spark):
    texts, items = made_up()
    rows = find_leaks(documents(spark, texts), spark.createDataFrame(items, ITEMS)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.n_hit, r.item_ids) == by_hand(texts[r.doc_id], items), texts[r.doc_id]


def test_a_changed_word_leaves_a_proximity_match(spark):
    item = "one two three four five six seven eight nine ten eleven twelve"
    text = "before " + item.replace("six", "other") + " after"
    row = find_leaks(documents(spark, [text]), spark.createDataFrame([("q", item)], ITEMS)).first()
    assert (row.n_hit, row.item_ids, row.near_ids) == (0, [], ["q"])


def test_proximity_matches_without_the_rarest_word_and_of_short_items(spark):
    long, short = "one two three four five six seven eight nine ten eleven twelve", "a quick fox jumps over some lazy dogs"
    texts = [long.replace("six", "other")] * 2 + ["six", short.replace("fox", "cat"), "fox", "a quick fox", short.replace("fox jumps over", "cat sits on")]
    rows = find_leaks(documents(spark, texts), spark.createDataFrame([("long", long), ("short", short)], ITEMS)).orderBy("doc_id").collect()
    assert [r.near_ids for r in rows] == [["long"], ["long"], [], ["short"], [], [], []]
    assert not any(r.n_hit for r in rows)


def test_leaked_rows_go_and_columns_stay(spark):
    texts, items = made_up()
    docs = documents(spark, texts)
    kept = drop_leaked(docs, spark.createDataFrame(items, ITEMS))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [i for i, t in enumerate(texts) if not by_hand(t, items)[1]]
    assert drop_leaked(docs, spark.createDataFrame([], ITEMS)).count() == len(texts)
    assert drop_leaked(docs.limit(0), spark.createDataFrame(items, ITEMS)).count() == 0
