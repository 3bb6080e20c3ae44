"""Joins whose sides grow with the input: nothing is gathered on the driver, however small Spark takes a side to be."""

import datetime as dt

from trendspark.functions.posts import parse_posts
from trendspark.operators.ranking import pushed_places
from trendspark.plans import feed_jobs

from .helpers import OPENING, matinee_posts, post


def broadcasts(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange")


def feed(spark, records):
    """Made-up feed records: (seconds after the opening at which they arrive, text)."""
    start = dt.datetime.fromtimestamp(OPENING / 1000, dt.timezone.utc)
    rows = [(0, i, start + dt.timedelta(seconds=s), text) for i, (s, text) in enumerate(records)]
    return spark.createDataFrame(rows, "stream_partition int, stream_offset long, arrival_time timestamp, value string")


def test_early_counts_broadcast_nothing(spark):
    records = feed(spark, [(120 * i, text) for i, text in enumerate(matinee_posts())])
    assert broadcasts(feed_jobs.early_counts(parse_posts(records))) == 0


def test_early_counts_take_each_windows_own_first_arrival(spark):
    late = [(0, post(1, OPENING, hashtags=["late"])), (59, post(2, OPENING + 595_000, hashtags=["late"])),
            (60, post(3, OPENING + 1_000, hashtags=["late"])), (700, post(4, OPENING + 600_000, hashtags=["late"]))]
    rows = feed_jobs.early_counts(parse_posts(feed(spark, late))).collect()
    got = {int(r["window_end"].timestamp() - OPENING / 1000): r["count"] for r in rows}
    # Posts 1 and 3 share the slot that ends after 10 s, post 2 is in the one after 600 s, post 4 in the one after 610 s.
    assert got == {e: 1 if e < 600 else 2 if e == 600 else 1 for e in range(10, 1201, 10)}


def test_pushed_places_broadcast_nothing(spark):
    start = dt.datetime.fromtimestamp(OPENING / 1000, dt.timezone.utc)
    used = spark.createDataFrame([(start, "#a", "x"), (start, "#a", "x"), (start, "#b", "y"), (start, "#b", "z")],
                                 "event_time timestamp, entity string, author string")
    places = pushed_places(used, 600, 10, 1)
    assert broadcasts(places) == 0
    got = {tuple(r)[1:] for r in places.collect()}
    assert got == {(1, "#a", 2, 1, "x", 2)}  # the only place is #a's, by name, though #b has more authors


def test_rule_comparison_broadcasts_no_counts(spark, tmp_path):
    feed(spark, [(120 * i, text) for i, text in enumerate(matinee_posts())]).write.parquet(f"{tmp_path}/post_stream.parquet")
    spark.createDataFrame([("top_exclude", "deny", None)], "list_name string, kind string, terms string") \
         .write.parquet(f"{tmp_path}/filter_lists.parquet")
    stored = []
    real, feed_jobs.materialize = feed_jobs.materialize, lambda df: stored.append(broadcasts(df)) or real(df)
    try:
        rows = feed_jobs.trigger_tradeoff(spark, str(tmp_path)).collect()
    finally:
        feed_jobs.materialize = real
    assert max(stored) == 1  # the blocks of arrival time put together, some 20 rows a day
    assert {(r["rule"], r["delay_s"], r["lost"]) for r in rows} == {
        ("watermark", 0, 0), ("watermark", 60, 0), ("watermark", 600, 0), ("watermark", 3600, 0), ("early", 60, 96)}


def test_broker_job_broadcasts_nothing(spark, tmp_path):
    feed(spark, [(120 * i, text) for i, text in enumerate(matinee_posts())]).write.parquet(f"{tmp_path}/post_stream.parquet")
    spark.createDataFrame([("track_main", "track", "#popcorn")], "list_name string, kind string, terms string") \
         .write.parquet(f"{tmp_path}/filter_lists.parquet")
    published = feed_jobs.broker_trends(spark, str(tmp_path))
    assert broadcasts(published) == 0
    assert published.where("topic = 'posts'").count() == 2
