"""Personal data in texts: fixed rules plus a span classifier learned without labels.

Emails, IP addresses, payment cards and phone numbers are found by fixed rules.
Other strings with digits (keys, tokens, identity numbers) are candidates. Weak
labelers vote on each of them: patterns, a gazetteer of credential prefixes, and
the words around. Expectation-maximisation over the whole corpus estimates how
reliable each labeler is and with it the probability that a candidate is
personal. A logistic classifier is trained on these probabilities and on features
the labelers don't see; it decides.

A candidate is described by its votes and a few coarse features, together one
small integer. So the corpus is reduced to at most ``N_CODES`` counts before
anything is fitted, whatever its size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "number")
KINDS = BASE_KINDS + ADDED_KINDS
SPANS = "array<struct<kind:string,start:int,end:int>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+").match
# The optional tails let a run of digits that doesn't fit be passed in one step.
_ips = re.compile(r"[0-9]+(?:\.([0-9]+)\.([0-9]+)\.([0-9]+))?").finditer
_cards = re.compile(r"[0-9](?:[\x20-]?[0-9])*").finditer
_phones = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]").finditer

Span = tuple[str, int, int]


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def base_spans(text: str) -> list[Span]:
    """Emails, IP addresses, cards and phone numbers, leftmost and without
    overlap in each kind; by start, then kind. Offsets count code points."""
    found: list[Span] = []
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if start < at and (domain := _domain(text, at + 1)):
            free = domain.end()
            found.append(("email", start, free))
        at = text.find("@", free)
    for m in _ips(text):
        if m[1] and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _cards(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    for m in _phones(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


# --- candidates, votes and features -------------------------------------------

# Public prefixes of access keys and tokens.
CREDENTIAL_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "glpat-", "sk_live_", "sk-", "xoxb-", "xoxp-", "AIza", "eyJ")
_near = re.compile(r"(?i)\b(?:token|key|secret|passw(?:or)?d|credential|auth|ssn|passport|account|iban|phone|tel|call)\b").search
_word = re.compile(r"[A-Za-z0-9_+/=.-]+")
_digit = re.compile(r"[0-9]").search
_id_number = re.compile(r"[0-9]{2,4}(?:[.-][0-9]{2,4}){2,}").fullmatch
_hex = re.compile(r"[0-9a-f]{24,}|[0-9A-F]{24,}").fullmatch
_capitals = re.compile(r"[A-Z0-9]{16,}").fullmatch
CONTEXT = 24  # characters looked at on either side
SHORTEST = 9

N_VOTES = 5
N_CODES = (1 << N_VOTES) * 4 * 3 * 2


def votes(token: str, before: str, after: str) -> tuple[bool, ...]:
    """One vote of each labeler: is this personal or secret?"""
    return (
        bool(_hex(token) or _capitals(token)),
        bool(_id_number(token)),
        token.startswith(CREDENTIAL_PREFIXES),
        bool(_near(before) or _near(after)),
        len(set(token)) >= 10,
    )


def describe(token: str, before: str, after: str) -> int:
    """Votes and coarse features of a candidate as one number below ``N_CODES``."""
    code = sum(v << i for i, v in enumerate(votes(token, before, after)))
    length = (len(token) >= 12) + (len(token) >= 20) + (len(token) >= 32)
    digits = sum(map(str.isdigit, token)) / len(token)
    quoted = before[-1:] in ("'", '"', "=", ":")
    return code + (1 << N_VOTES) * (length + 4 * ((digits > 0.25) + (digits > 0.75) + 3 * quoted))


def candidates(text: str, taken: list[Span]) -> Iterator[tuple[str, int, int, int]]:
    """Words with a digit outside the spans already found: kind, start, end, code."""
    covered = sorted((start, end) for _, start, end in taken)
    at = k = 0
    while m := _digit(text, at):
        start = m.start()
        start = at + len(text[at:start].rstrip(_LOCAL + "_/="))
        end = _word.match(text, m.start()).end()
        at = end
        while k < len(covered) and covered[k][1] <= start:
            k += 1
        while start < end and text[end - 1] in ".-":
            end -= 1
        if end - start >= SHORTEST and not (k < len(covered) and covered[k][0] < end):
            token = text[start:end]
            kind = "number" if _id_number(token) else "secret"
            yield kind, start, end, describe(token, text[max(0, start - CONTEXT):start], text[end:end + CONTEXT])


# --- fitting ------------------------------------------------------------------

def _features(codes: np.ndarray) -> np.ndarray:
    """Indicator columns of each code, with a constant."""
    rest = codes >> N_VOTES
    length, digits, quoted = rest % 4, rest // 4 % 3, rest // 12
    bits = [(codes >> i & 1) for i in range(N_VOTES)]
    return np.stack([np.ones_like(codes), *bits, *(length == i for i in (1, 2, 3)), *(digits == i for i in (1, 2)), quoted], 1).astype(float)


def label_probabilities(codes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that candidates of each code are personal, by
    expectation-maximisation over the labelers' hit and false-alarm rates."""
    vote = _features(codes)[:, 1:1 + N_VOTES]
    p = np.where(vote.sum(1) >= 2, 0.9, 0.1)
    for _ in range(rounds):
        yes, no = counts * p, counts * (1 - p)
        share = (yes.sum() + 1) / (counts.sum() + 2)
        # A weak prior keeps a labeler better than chance where votes are few.
        hit, alarm = (yes @ vote + 2) / (yes.sum() + 3), (no @ vote + 1) / (no.sum() + 6)
        odds = np.log(share / (1 - share)) + vote @ np.log(hit / alarm) + (1 - vote) @ np.log((1 - hit) / (1 - alarm))
        p = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return p


def fit_classifier(codes: np.ndarray, counts: np.ndarray, steps: int = 25) -> np.ndarray:
    """Weights of a logistic classifier trained on the estimated labels."""
    x, p = _features(codes), label_probabilities(codes, counts)
    n = counts / counts.sum()
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton steps with a small ridge
        q = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (n * q * (1 - q))[:, None]).T @ x + 1e-3 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (n * (p - q)) - 1e-3 * w)
    return w


def personal_codes(docs: DataFrame, text: str = "text") -> frozenset[int]:
    """Fits labelers and classifier on all candidates of the corpus and returns
    the candidate codes that count as personal; none if there are no candidates."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = np.zeros(N_CODES, np.int64)
        for batch in batches:
            for t in batch[text]:
                if t and _digit(t):
                    for c in candidates(t, base_spans(t)):
                        n[c[3]] += 1
        yield pd.DataFrame({"code": np.flatnonzero(n), "n": n[n > 0]})

    rows = (docs.select(F.col(text)).mapInPandas(count, "code int, n long")
            .groupBy("code").agg(F.sum("n").alias("n")).collect())  # at most N_CODES rows
    if not rows:
        return frozenset()
    codes, counts = np.array([r.code for r in rows]), np.array([r.n for r in rows], float)
    w = fit_classifier(codes, counts)
    every = np.arange(N_CODES)
    return frozenset(every[_features(every) @ w > 0].tolist())


# --- using --------------------------------------------------------------------

def spans_of(text: str | None, personal: frozenset[int]) -> list[Span]:
    """All spans of one text by start, then kind."""
    if not text:
        return []
    base = base_spans(text)
    added = [(kind, start, end) for kind, start, end, code in candidates(text, base) if code in personal] if personal and _digit(text) else []
    return sorted(base + added, key=lambda s: (s[1], KINDS.index(s[0]))) if added else base


def find_personal_data(docs: DataFrame, personal: frozenset[int], text: str = "text", spans: str = "spans") -> DataFrame:
    """``docs`` with its personal data in the array ``spans`` (kind, start, end in
    code points, end exclusive). Null and empty texts have none."""
    @F.pandas_udf(SPANS)
    def found(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in spans_of(t, personal)])

    return docs.withColumn(spans, found(F.col(text)))


def redact(text: str | None, personal: frozenset[int]) -> str | None:
    """``text`` with each span replaced by its kind in brackets; of spans that
    overlap, the first one names the whole stretch."""
    out, done, end = [], 0, 0
    for kind, start, stop in spans_of(text, personal):
        if start >= end:
            out += [text[done if not out else end:start], f"[{kind.upper()}]"]
        end = max(end, stop)
        done = end
    return "".join(out) + text[end:] if out else text


def redact_personal_data(docs: DataFrame, personal: frozenset[int], text: str = "text") -> DataFrame:
    """``docs`` with personal data replaced in ``text``. ``n_chars`` follows if there
    is such a column; all others are kept."""
    @F.pandas_udf("string")
    def cleaned(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, personal))

    docs = docs.withColumn(text, cleaned(F.col(text)))
    return docs.withColumn("n_chars", F.length(text).cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the spans
    found by fixed rules, and all spans as ``kind:start:end``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, personal_codes(docs))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s.kind.isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS),
        F.sha2(listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
