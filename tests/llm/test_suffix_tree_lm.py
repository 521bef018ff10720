"""The tree's scores against a small one that is built in memory."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelprep.llm import suffix_tree_lm as lm
from tests.llm.tables import ODD_TEXTS, documents


def words_of(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", lower) if w] + [None]


class SmallTree:
    """Contexts and next words in dictionaries."""

    def __init__(self, texts, longest):
        self.count = Counter(w for t in texts for w in t)
        self.total = sum(self.count.values())
        self.symbols = {w for w, n in self.count.items() if n >= lm.FREQUENT}
        self.common = sum(self.base(w) for w in self.symbols)
        self.states = {}
        for size in range(1, longest + 1):
            follow = {}
            for text in texts:
                marks = [self.symbol(w) for w in text]
                for i in range(size, len(text)):
                    context = tuple(marks[i - size:i])
                    if all(context):
                        follow.setdefault(context, Counter())[marks[i]] += 1
            new = {}
            for context, nexts in follow.items():
                n = sum(nexts.values())
                if n >= lm.LEAST_CONTEXT:
                    before = {s: self.of_symbol(context[1:], s) for s in nexts}
                    gains = [sum(k * math.log((1 - w) * (k - 1) / (n - 1) / before[s] + w) for s, k in nexts.items()) for w in lm.WEIGHTS]
                    if max(gains) >= lm.LEAST_GAIN:
                        new[context] = (nexts, n, lm.WEIGHTS[gains.index(max(gains))])
            self.states |= new

    def base(self, word):
        return (self.count[word] + 0.1) / (self.total + 0.1 * (len(self.count) + 1))

    def symbol(self, word):
        return ("", word) if word in self.symbols else None

    def of_symbol(self, context, symbol):
        if not context:
            return self.base(symbol[1]) if symbol else 1 - self.common
        shorter = self.of_symbol(context[1:], symbol)
        if context not in self.states:
            return shorter
        nexts, n, weight = self.states[context]
        return (1 - weight) * nexts[symbol] / n + weight * shorter

    def score(self, text, longest):
        marks, out = [self.symbol(w) for w in text], 0.0
        for i, word in enumerate(text):
            context = ()
            while len(context) < min(longest, i) and marks[i - len(context) - 1]:
                context = (marks[i - len(context) - 1], *context)
            out += math.log10(self.of_symbol(context, marks[i]) / self.of_symbol((), marks[i]) * self.base(word))
        return out


def chain(rng, n):
    """Words that mostly follow from the last one or the last three, with rare ones between."""
    last, out = [0, 0, 0], []
    for _ in range(n):
        word = rng.choice([sum(last) % 5, last[-1] + 1, last[-1] + 1, rng.randrange(5)]) % 5
        last = [*last[1:], word]
        out.append(f"w{word}" if rng.random() < 0.95 else f"Rare{rng.randrange(500)}")
    return " ".join(out)


@pytest.mark.parametrize("longest,cuts", [(2, {}), (3, {"block": 900, "bucket": 1500, "least_spread": 120})])
def test_matches_a_small_tree(spark, longest, cuts):
    rng = random.Random(8)
    texts = [chain(rng, rng.randrange(150)) for _ in range(200)] + [*ODD_TEXTS, "w1 w2 " * 6000]
    held = lambda i: i % 7 == 3
    rows = lm.score_texts(documents(spark, texts).repartition(3), F.col("doc_id") % 7 == 3, longest, **cuts).collect()
    tree = SmallTree([words_of(t) for i, t in enumerate(texts) if not held(i)], longest)
    assert any(len(context) == longest for context in tree.states)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        words = words_of(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(words), sum(w in tree.count for w in words), tree.total)
        assert r.base_score == pytest.approx(sum(math.log10(tree.base(w)) for w in words))
        assert r.score == pytest.approx(tree.score(words, longest), rel=1e-5)
    unseen = [r for r in rows if r.held_out and r.doc_id < 200]
    assert sum(r.score for r in unseen) > 0.95 * sum(r.base_score for r in unseen)  # both below 0


def test_shares_add_up_to_one():
    rng = random.Random(2)
    tree = SmallTree([words_of(chain(rng, 60)) for _ in range(100)], 2)
    for context in list(tree.states)[:20]:
        assert sum(tree.of_symbol(context, tree.symbol(w)) for w in tree.symbols) + tree.of_symbol(context, None) == pytest.approx(1)


def test_no_rows_and_nothing_to_learn_from(spark):
    assert lm.score_texts(documents(spark, []), F.lit(False)).collect() == []
    rows = lm.score_texts(documents(spark, ["a b", None], [None, None]), F.lit(True)).collect()
    assert [(r.doc_id, r.n_known, r.train_tokens) for r in rows] == [(None, 0, 0)] * 2
