"""Personal data: fixed rules against plain patterns, the learned part on planted secrets.
All addresses, numbers and keys here are made up."""

import random
import re

from panelprep.llm.personal_data import base_spans, find_personal_data, personal_codes, redact_personal_data
from tests.llm.tables import ODD_TEXTS, documents, sentence

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, found):
    digits = [int(c) for c in found if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        odd, even = digits[-1::-2], digits[-2::-2]
        return 12 <= len(digits) <= 19 and (sum(odd) + sum(2 * d - 9 * (d > 4) for d in even)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), i, kind, m.end()) for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text) if valid(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_fixed_rules_equal_plain_patterns():
    rng = random.Random(4)
    parts = ["@", "a", ".", "-", "+", " ", "1", "25", "192.168.0.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "x_y@mail.example", "é", "(", "%", "٣"]
    for _ in range(20000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        assert base_spans(text) == by_hand(text), text


def planted(rng, n):
    """Texts with a secret each, its place, and as many texts with harmless digits."""
    hexes = lambda k: "".join(rng.choice("0123456789abcdef") for _ in range(k))
    capitals = lambda k: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789") for _ in range(k))
    out = []
    for i in range(n):
        secret = rng.choice([f"7{hexes(38)}c", f"AKIA7{capitals(15)}"])
        lead = f"{sentence(rng, 12)} {rng.choice(['token', 'secret', 'key'])}: "
        out.append((f"{lead}{secret} {sentence(rng, 12)}", (len(lead), len(lead) + len(secret))))
        out.append((f"{sentence(rng, 12)} {rng.choice(['chapter-12', 'picture_0007', 'version2.0', 'release-2021'])} {sentence(rng, 12)}", None))
    return out


def test_learned_spans_on_held_out_texts(spark):
    rng = random.Random(6)
    known = personal_codes(documents(spark, [text for text, _ in planted(rng, 300)]))
    held_out = planted(rng, 200)
    rows = find_personal_data(documents(spark, [text for text, _ in held_out]), known).orderBy("doc_id").collect()
    hits = [[(s.start, s.end) for s in r.spans] for r in rows]
    assert sum(place in found for (_, place), found in zip(held_out, hits) if place) >= 0.95 * 200
    assert sum(bool(found) for (_, place), found in zip(held_out, hits) if not place) <= 0.02 * 200


def test_tokens_of_any_length(spark):
    rng = random.Random(7)
    # Made up: signed web tokens with random content.
    part = lambda n: "".join(rng.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(n))
    tokens = [f"eyJ{part(30)}.eyJ{part(n)}.{part(43)}" for n in (100, 433, 434, 700, 5000)] + [f"eyJ{'x' * 600}7{part(20)}"]
    known = personal_codes(documents(spark, [text for text, _ in planted(rng, 300)]))
    docs = documents(spark, [f"the token: {token} and more" for token in tokens])
    rows = find_personal_data(docs, known).orderBy("doc_id").collect()
    assert [[tuple(s) for s in r.spans] for r in rows] == [[("secret", 11, 11 + len(token))] for token in tokens]


def test_redaction_replaces_spans_only(spark):
    docs = documents(spark, ODD_TEXTS + ["Write to é jo@mail.example, or 10.0.0.1!"])
    out = redact_personal_data(docs, personal_codes(docs))
    assert out.columns == docs.columns
    assert [r.text for r in out.orderBy("doc_id").collect()] == ODD_TEXTS + ["Write to é [EMAIL], or [IP]!"]
    assert find_personal_data(docs.limit(0), frozenset()).count() == 0
