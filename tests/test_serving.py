"""The serving loader and the broker job as streams, stopped and started again, against their batch results."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.helpers import post
from trendspark.functions.posts import parse_posts
from trendspark.functions.terms import TermList
from trendspark.plans import feed_jobs, line_jobs
from trendspark.sources.snapshots import served_snapshot
from trendspark.sources.store import create_count_table
from trendspark.sources.streams import read_record_files
from trendspark.streaming.loaders import run_early_counts, run_forwarder
from trendspark.streaming.serving import run_serving_loader

NOW = {"availableNow": True}


def test_serving_loader_applies_each_load_once(spark, tmp_path):
    folder, table, source = data_dir("sf0.001"), "served_counts", tmp_path / "lines"
    os.makedirs(source)
    lines = pq.read_table(f"{folder}/published_lines.parquet").sort_by([("publish_time", "ascending"), ("message_id", "ascending")])
    expected = line_jobs.serving_loader(spark, folder).orderBy("load_start").collect()

    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_count_table(spark, table)
    stored = spark.read.parquet(f"{folder}/entity_counts.parquet").withColumn("day", F.to_date("timestamp"))
    stored.select(spark.table(table).columns).write.insertInto(table)
    before = spark.table(table).count()
    audit, snapshot = str(tmp_path / "audit"), str(tmp_path / "snapshot")
    cuts = [0, len(lines) // 3, len(lines) // 2, len(lines)]
    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
        pq.write_table(lines.slice(a, b - a), source / f"{i}.parquet")
        stream = spark.readStream.schema("message_id long, topic string, publish_time timestamp, line string").parquet(str(source))
        run_serving_loader(stream, table, snapshot, audit, str(tmp_path / "staging"), str(tmp_path / "ckpt"), NOW).awaitTermination()

    loaded = spark.read.parquet(audit).drop("batch").orderBy("load_start").collect()
    assert list(map(tuple, loaded)) == list(map(tuple, expected[:-1]))  # the last load waits for a later line
    assert spark.table(table).count() == before + sum(r["inserted"] - r["deleted"] for r in loaded)
    held = served_snapshot(spark, snapshot).first()
    assert (held["window_end"], held["top"]) == (loaded[-1]["snapshot_end"], loaded[-1]["top"])
    spark.sql(f"DROP TABLE {table}")


def _feed(folder, records):
    """Write feed files: lists of (seconds of arrival, post id, event second, tags), all made up for the test."""
    start = dt.datetime(2025, 3, 2, 12, tzinfo=dt.timezone.utc)
    os.makedirs(folder, exist_ok=True)
    number = sum(len(pq.read_table(os.path.join(folder, f))) for f in os.listdir(folder) if f.endswith(".parquet"))
    rows = [(0, number + i, start + dt.timedelta(seconds=at), post(pid, int((start.timestamp() + event) * 1000), hashtags=tags))
            for i, (at, pid, event, tags) in enumerate(records)]
    kinds = [pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.string()]
    names = ["stream_partition", "stream_offset", "arrival_time", "value"]
    pq.write_table(pa.table([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names), os.path.join(folder, f"{number}.parquet"))


def test_broker_job_fires_by_arrival_time(spark, tmp_path):
    feed, posts, counts = (str(tmp_path / x) for x in ("feed", "posts", "counts"))
    track = TermList("track", ("#gala",))
    parts = [[(0.0, 1, -3, ["gala", "dress"]), (1.5, 2, 0, ["film"])],
             [(59.9, 3, 20, ["Gala"]), (60.0, 4, -3, ["gala"]), (60.0, 4, -3, ["gala"])],  # one in time, two at the deadline
             [(61.0, 5, 700, ["gala", "film"]), (300.0, 6, -3, ["gala", "dress"])],  # long after the window has fired
             [(100_000.0, 7, 100_000, ["film"]), (100_001.0, 8, 100_000, ["gala"])], [(200_000.0, 9, 200_000, ["gala"])]]
    for part in parts:  # each part is read by new runs of both stages, as after a stop
        _feed(feed, part)
        run_forwarder(read_record_files(spark, feed), track, posts, str(tmp_path / "c1"), trigger=NOW).awaitTermination()
        run_early_counts(read_record_files(spark, posts), counts, str(tmp_path / "c2"), trigger=NOW).awaitTermination()

    forwarded = parse_posts(spark.read.parquet(posts))
    assert sorted(r["id"] for r in forwarded.select("id").collect()) == [1, 3, 4, 4, 5, 6, 8, 9]
    closed = feed_jobs.early_counts(forwarded.where("id < 9"))  # the windows of the last post wait for further records
    assert sorted(r[0] for r in spark.read.parquet(counts).select("value").collect()) == sorted(
        r[0] for r in closed.select("line").collect())
