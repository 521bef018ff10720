"""The tree's sums against sums over all terms."""

import random
import re
from collections import Counter, defaultdict

from panelprep.llm.source_audit import PARTS, audit_sources
from tests.llm.tables import documents

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(rows: list[tuple], top: int) -> set[tuple]:
    texts, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = TERM.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        texts[lang or ""].update(set(terms))
        counts[lang or "", source or ""].update(terms)
    out = set()
    for lang in texts:
        kept = [t for t, n in texts[lang].items() if n >= 3]
        sources = [s for at, s in counts if at == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def share(c):
            total = sum(c[t] for t in kept)
            return {t: 1 + PARTS * (c[t] + 1) // (total + len(kept)) for t in kept}

        gap = lambda p, q: (p - q) ** 2 // q
        shares, all_of = {s: share(counts[lang, s]) for s in sources}, share(whole)
        for s in sources:
            p = shares[s]
            found = {"pair": [(-sum(gap(p[t], shares[o][t]) for t in kept), o) for o in sources if o != s],
                     "term": [(-gap(p[t], all_of[t]), t) for t in kept if counts[lang, s][t] and p[t] > all_of[t]]}
            for part, items in found.items():
                for rank, (value, item) in enumerate(sorted(items, key=lambda x: (x[0], x[1].encode()))[:top if part == "term" else None], 1):
                    out.add((lang, s, part, item, -value, rank))
    return out


def check(spark, rows, top=200):
    docs = documents(spark, [r[2] for r in rows]).drop("lang", "source")
    groups = spark.createDataFrame([(i, r[0], r[1]) for i, r in enumerate(rows)], "doc_id long, lang string, source string")
    got = audit_sources(docs.join(groups, "doc_id"), top).collect()
    want = expected(rows, top)
    assert len(got) == len(want)
    assert {tuple(r) for r in got} == want


def test_matches_sums_over_all_terms(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in "abcdeéÉ語Z" for b in "xyzw"]
    rows = [(rng.choice(["en", "en", "de"]), f"s{min(rng.randrange(9), 5)}",
             " ".join(words[int(rng.random() ** 2 * len(words))] for _ in range(rng.randrange(30)))) for _ in range(150)]
    check(spark, rows)
    check(spark, rows, top=3)


def test_odd_rows(spark):
    long_text = "Same words again, 12 times. " * 20_000
    check(spark, [(None, None, None), ("en", None, ""), ("en", "a", long_text), ("en", "b", "same WORDS"), ("en", "b", "same WORDS"),
                  ("en", "only numbers", "1 2 3"), ("fr", "a", "un"), ("fr", "b", "deux")])


def test_no_rows(spark):
    assert audit_sources(documents(spark, [])).collect() == []
