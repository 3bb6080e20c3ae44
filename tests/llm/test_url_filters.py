from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from trendspark.llm.url_filters import judge_urls

RULES = {"net/": "block", "example.net/en/": "allow", "org/fr/": "allow", "bad.org/": "block"}


def judged(spark, urls, labels=(), **options):
    """Verdicts by row number; ``labels`` says which of the first URLs are unwanted."""
    known = list(labels) + [None] * (len(urls) - len(labels))
    pages = spark.createDataFrame([(i, u, k) for i, (u, k) in enumerate(zip(urls, known))], "page_id long, url string, spam boolean")
    found = judge_urls(pages.withColumn("path", F.lit(1)), RULES, **options)
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.orderBy("page_id").collect()}


def test_parts_and_rules(spark):
    urls = ["https://A.Example.NET/en/1?x=/fr/#y", "http://example.net/EN/", "ftp://xnet/en", "http://a.net", "http://a.net/?q",
            "http://www.org/fr/", "http://x.bad.org/fr/1", "no scheme/net/", None, "", "://net/a://b/", "http://É.net#a/b", "a\nb://c.net/"]
    assert list(judged(spark, urls, min_support=0.5).values()) == [
        ("a.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/EN/", "net/", "block"),
        ("xnet", "/en", None, "allow"), ("a.net", "", None, "allow"), ("a.net", "/", "net/", "block"),
        ("www.org", "/fr/", "org/fr/", "allow"), ("x.bad.org", "/fr/1", "bad.org/", "block"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("net", "/a://b/", "net/", "block"), ("É.net", "", None, "allow"),
        ("c.net", "/", "net/", "block")]


def test_mined_rules_reach_further_addresses_of_a_blocked_site(spark):
    urls = [f"http://pills.de/buy/{i}" for i in range(60)] + [f"http://news{i % 9}.com/buy/{i}" for i in range(60)]
    urls += ["http://pills.com/buy/1", "http://www.pills.com/about", "http://news3.com/about", "http://pills.org/fr/"]
    found = judged(spark, urls, [True] * 60 + [False] * 60, min_support=0.05, min_confidence=0.9)
    assert [found[i][3] for i in range(120, 124)] == ["block", "block", "allow", "allow"]
    assert {found[i][3] for i in range(60, 120)} == {"allow"}


def test_tokens_count_wherever_they_stand(spark):
    deep = "/".join("abcdefghijklmnopqrstuvwxyz")
    urls = [f"http://s{i}.com/{deep}/casino" for i in range(20)] + [f"http://s{i}.com/{deep}" for i in range(20)]
    urls += ["http://x.com/a/b/c/d/e/casino/1", "http://casino.com/a/b/c/d/e", "http://1.2.3.4.5.com/casino"]
    found = judged(spark, urls, [True] * 20 + [False] * 20)
    assert [found[i][3] for i in (0, 20, 40, 41, 42)] == ["block", "allow", "block", "allow", "block"]


def brute_force(urls, labels, least, confidence):
    """Unwanted URLs by every combination of up to four tokens."""
    def combinations_of(url):
        host, _, path = url.split("://")[1].partition("/")
        tokens = sorted({"host " + x for x in host.split(".")} | {"path " + x for x in path.split("/") if x})
        return [c for n in range(1, 5) for c in combinations(tokens, n)]

    seen, bad = Counter(), Counter()
    for url, label in zip(urls, labels):
        if label is not None:
            seen.update(combinations_of(url))
            bad.update(combinations_of(url) if label else [])
    rules = {c for c in bad if bad[c] >= least and bad[c] >= confidence * seen[c]}
    return ["block" if rules & set(combinations_of(u)) else "allow" for u in urls]


def test_mined_rules_equal_all_combinations(spark):
    chance = Random(5)
    urls = [f"http://{chance.choice('abcd')}.{chance.choice(['com', 'de', 'fr'])}/{chance.choice('xyz')}" for _ in range(400)]
    labels = [chance.choice([None, u[7] == "a" or (u[7] == "b" and ".de" in u) or (".fr" in u and u[-1] == "x")]) for u in urls]
    want = brute_force(urls, labels, 5, 0.95)
    assert [v[3] for v in judged(spark, urls, labels).values()] == want
    assert 50 < want.count("block") < 350


def test_empty_table(spark):
    assert judged(spark, ["http://a.net/"][:0]) == {}
