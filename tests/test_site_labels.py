from datetime import datetime

from pyspark.sql import functions as F

from trendspark.operators.site_labels import label_pages, site_host


def labels(spark, urls, reports):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [(i, datetime(2025, 3, 1, 0, minute), reader, site, verdict)
            for i, (minute, reader, site, verdict) in enumerate(reports)]
    table = spark.createDataFrame(rows, "report_id long, reported_at timestamp, reporter string, site string, verdict string")
    return {r.page_id: (r.spam, r.spam_votes, r.ok_votes) for r in label_pages(pages, table).collect()}


def test_hosts(spark):
    urls = ["https://me:pw@A.Shop.org:8080/x@y", "http://shop.org", "//shop.org", None, "http:///x", "x://[ ] ://b/", "a://b.c:?q"]
    table = spark.createDataFrame([(u,) for u in urls], "url string").select(site_host(F.col("url")).alias("h"))
    assert [r.h for r in table.collect()] == ["a.shop.org", "shop.org", "", "", "", "[ ] :", "b.c:"]


def test_a_readers_latest_covering_report_is_their_vote(spark):
    urls = ["http://shop.org/1", "http://www.shop.org/2", "http://a.www.shop.org/3", "http://myshop.org/4", None]
    reports = [(1, "ann", "shop.org", "spam"), (2, "ann", " WWW.shop.org ", "OK"), (3, "bob", "www.shop.org", "spam"),
               (4, "bob", "shop.org", "spam"), (5, "cas", "a.www.shop.org", "spam"), (5, "cas", "a.www.shop.org", "ok"),
               (6, None, "shop.org", "ok"), (7, "dan", "shop.org", "unsure"), (8, "dan", " ", "spam"), (9, "eve", None, "ok")]
    want = {0: (True, 2, 0), 1: (None, None, None), 2: (False, 1, 2), 3: (None, None, None), 4: (None, None, None)}
    assert labels(spark, urls, reports) == want
    assert labels(spark, urls, reports + reports) == want


def test_empty_tables(spark):
    assert labels(spark, [], []) == {}
    assert labels(spark, ["http://a.org/"], []) == {0: (None, None, None)}
