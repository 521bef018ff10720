"""Removed bytes against a count of all 200-byte strings."""

import random
from collections import Counter

import pytest

from panelprep.llm.repeats import LENGTH, remove_repeats
from tests.llm.tables import ODD_TEXTS, documents, sentence


def by_hand(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if seen[d[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        out.append(bytes(b for b, g in zip(d, gone) if not g))
    return out


def made_up():
    rng = random.Random(2)
    shared = [sentence(rng, 60) for _ in range(4)] + ["é日" * 90]
    texts = ODD_TEXTS + ["a" * 199, "b" * 200, "b" * 200, "c" * 201, "xy" * 400, shared[0], shared[0]]
    for _ in range(40):
        passage = rng.choice(shared)
        start = rng.randrange(60)
        texts.append(f"{sentence(rng, rng.randrange(30))} {passage[start:start + rng.randrange(150, 400)]} {sentence(rng, rng.randrange(60))}")
    return texts


@pytest.mark.parametrize("block", [3, 1 << 14])
def test_kept_bytes_equal_those_of_a_full_count(spark, block):
    texts = made_up()
    rows = remove_repeats(documents(spark, texts), block).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == by_hand(texts)


def test_phrases_repeated_at_the_end_of_a_text(spark):
    texts = [f"{i:010d}" + phrase * 300 for i, phrase in enumerate("-=~_")]
    texts = [t[:10 + n] for t, n in zip(texts, (201, 250, 283, 200))] + ["0123456789" * 4 + "ab" * 110]
    rows = remove_repeats(documents(spark, texts)).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in rows] == by_hand(texts)
    assert [r.n_removed for r in rows] == [201, 250, 283, 0, 220]


def test_no_texts(spark):
    assert remove_repeats(documents(spark, []).limit(0)).count() == 0
