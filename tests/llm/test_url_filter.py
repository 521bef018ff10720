"""URL verdicts against a search through the whole list."""

import random

from pyspark.sql import functions as F

from panelprep.llm import bloom
from panelprep.llm.url_filter import judge_urls


def by_hand(url, listed):
    rest = url.partition("://")[2] if url else ""
    end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host, path = "".join(c.lower() if c.isascii() else c for c in rest[:end]), rest[end:].split("?")[0].split("#")[0]
    fits = []
    for rule in listed:
        site, _, section = rule.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + section):
            fits.append(rule)
    rule = max(fits, key=lambda r: (len(r), r), default=None)
    return host, path, rule, listed.get(rule, "allow")


def test_verdicts_equal_a_full_search(spark):
    rng = random.Random(3)
    names, parts = ["a", "b", "net", "org", "example", "é"], ["", "x", "y", "de", "de-at"]
    host = lambda n: ".".join(rng.choice(names) for _ in range(rng.randrange(1, n)))
    listed = {f"{host(4)}/{''.join(rng.choice(parts[1:]) + '/' for _ in range(rng.randrange(3)))}": rng.choice(["allow", "block"]) for _ in range(60)}
    urls = [None, "", "no scheme", "://", "http://", "http:///x/", "http://b", "http://A.B?x://y/", "x://b/de#/x/", "x\n://b/d\ne/"]
    urls += [f"https://{host(6).upper() if i % 5 == 0 else host(6)}/{'/'.join(rng.choice(parts) for _ in range(rng.randrange(5)))}{rng.choice(['', '?q=/', '#/'])}"
             for i in range(500)]
    pages = spark.createDataFrame([(i, u, "x", "x") for i, u in enumerate(urls)], "page_id int, url string, rule string, host string")
    rules = spark.createDataFrame(list(listed.items()), "rule string, verdict string")
    rows = judge_urls(pages, rules).orderBy("page_id").select("host", "path", "rule", "verdict").collect()
    for url, row in zip(urls, rows, strict=True):
        assert tuple(row) == by_hand(url, listed), url
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0


def test_listed_pages_decide_where_no_section_fits(spark):
    listed = {"example.com/bad.html": "block", "example.com/de/": "allow", "example.com/de/bad.html": "block", "b.org/x": "block"}
    expected = {
        "https://Example.com/bad.html?q=1#top": ("example.com/bad.html", "block"),
        "https://example.com/bad.html/": (None, "allow"),
        "https://example.com/bad.htm": (None, "allow"),
        "https://www.example.com/bad.html": (None, "allow"),
        "https://example.com/de/bad.html": ("example.com/de/", "allow"),
        "http://b.org/x": ("b.org/x", "block"),
        "http://b.org/x/y": (None, "allow"),
    }
    pages = spark.createDataFrame([(url,) for url in expected], "url string")
    for rules in (listed, {k: v for k, v in listed.items() if not k.endswith("/")}):
        rows = judge_urls(pages, spark.createDataFrame(list(rules.items()), "rule string, verdict string")).collect()
        found = {r.url: (r.rule, r.verdict) for r in rows}
        assert found == expected | ({} if rules is listed else {"https://example.com/de/bad.html": ("example.com/de/bad.html", "block")})


def test_filter_passes_all_its_keys_and_few_others(spark):
    keys = spark.range(20000).select(F.concat(F.lit("k"), "id").alias("key"))
    bits = bloom.build(keys, "key")
    assert keys.where(bloom.may_contain(bits, F.col("key"))).count() == 20000
    others = spark.range(20000).select(F.concat(F.lit("other"), "id").alias("key"))
    assert others.where(bloom.may_contain(bits, F.col("key"))).count() < 400
