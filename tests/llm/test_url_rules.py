"""URL rules against plain versions; all URLs are made up for the tests."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from tidemark.llm import url_rules

PAGES = "page_id long, url string, host int, rule string"


def test_listed_rules(spark):
    want = {
        "http://A.Example.NET/en/1?x=/de/#t": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr/": ("example.net", "/fr/", "net/", "block"),
        "https://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "x://www.example.com/de/a://b": ("www.example.com", "/de/a://b", "example.com/de/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.org/fr/#": ("example.org", "/fr/", "org/fr/", "allow"),
        "http://É.ORG?q": ("É.org", "", None, "allow"),
        "//example.net/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, 1, "x") for i, u in enumerate(want)], PAGES)
    none = url_rules.mine_rules(spark.createDataFrame([], "url string, blocked boolean"))
    judged = {r.url: tuple(r.judged) for r in url_rules.judge_urls(pages, none).collect()}
    assert judged == want
    assert url_rules.judge_urls(pages.limit(0), none).count() == 0


def test_mined_rules_equal_enumeration(spark):
    rng = random.Random(3)
    urls = []
    for _ in range(600):
        host, folder, field = rng.choice(["shop", "blog", "bets"]), rng.choice(["en", "win", "news"]), rng.choice(["", "?ref=1", "?id=2&ref=3"])
        blocked = host == "bets" and folder == "win" or field == "?id=2&ref=3" and host == "shop" or rng.random() < 0.02
        urls.append((f"http://{host}.test/{folder}/{rng.randrange(50)}{field}", blocked))
    urls += [(None, True), ("http://shop.test/", None)]
    labelled = spark.createDataFrame(urls, "url string, blocked boolean")
    tokens = [(frozenset(r.tokens), r.blocked) for r in labelled.select(url_rules.url_tokens(F.col("url")).alias("tokens"), "blocked").collect()[:600]]
    want, universe = set(), sorted({t for s, _ in tokens for t in s})
    for size in range(1, 6):
        for part in map(frozenset, combinations(universe, size)):
            holders = [blocked for s, blocked in tokens if part <= s]
            if sum(holders) >= 0.01 * len(tokens) and sum(holders) >= 0.9 * len(holders) and not any(w < part for w in want):
                want.add(part)
    rules = url_rules.mine_rules(labelled)
    assert want and {frozenset(r.tokens) for r in rules.collect()} == want
    assert all(r.anchor in r.tokens for r in rules.collect())
    pages = spark.createDataFrame([(1, u, 1, "x") for u, _ in urls], PAGES)
    got = [r.judged.verdict for r in url_rules.judge_urls(pages, rules, listed=()).collect()]
    assert got[:600] == ["block" if any(w <= s for w in want) else "allow" for s, _ in tokens]
    assert got[600:] == ["allow", "allow"]


def test_registered_query_judges_every_page(spark, sf0001):
    rows = url_rules.judged_pages(spark, sf0001).collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/pages.parquet").count()
    assert {r.verdict for r in rows} == {"allow", "block"}
    assert any(r.rule is None and r.verdict == "block" for r in rows)
