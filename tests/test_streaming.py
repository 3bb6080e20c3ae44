"""Streaming jobs against their batch twins, on small feeds written as one file per micro-batch."""

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import post
from trendspark.functions.entities import extract_entities
from trendspark.functions.posts import parse_posts
from trendspark.operators.lateness import late_windowed_counts, prior_max
from trendspark.operators.ranking import latest_top
from trendspark.functions.formats import parse_top_lines
from trendspark.schemas import STREAM_SCHEMA
from trendspark.sources.streams import read_record_files
from trendspark.streaming.live import feed_posts, stream_counts
from trendspark.streaming.state import stream_latest_top

BASE = dt.datetime(2025, 3, 2, 12, 0, 0)


def _write_batches(folder, batches, start_offset=0):
    """One Parquet file of broker records per batch; records arrive in list order."""
    os.makedirs(folder, exist_ok=True)
    offset = start_offset
    for i, batch in enumerate(batches):
        rows = {"stream_partition": [], "stream_offset": [], "arrival_time": [], "value": []}
        for value in batch:
            rows["stream_partition"].append(0)
            rows["stream_offset"].append(offset)
            rows["arrival_time"].append(BASE + dt.timedelta(seconds=offset))
            rows["value"].append(value)
            offset += 1
        schema = pa.schema([("stream_partition", pa.int32()), ("stream_offset", pa.int64()),
                            ("arrival_time", pa.timestamp("us", tz="UTC")), ("value", pa.string())])
        path = os.path.join(folder, f"part-{start_offset + i:05d}.parquet")
        pq.write_table(pa.table(rows, schema=schema), path)
        stamp = 1_700_000_000 + start_offset + i  # the file source reads files in modification-time order
        os.utime(path, (stamp, stamp))
    return offset


def _run_counts(spark, src, size, slide, sink_name):
    stream = read_record_files(spark, src, max_files=1)
    counts = stream_counts(feed_posts(stream), size, slide)
    q = (counts.writeStream.format("memory").queryName(sink_name).outputMode("append")
               .trigger(availableNow=True).start())
    q.awaitTermination()
    return {(r["window_end"], r["entity"], r["count"]) for r in spark.table(sink_name).collect()}


def test_late_rows_keep_their_open_windows(spark, tmp_path):
    src = str(tmp_path / "feed")
    def secs(s):
        return s * 1000

    _write_batches(src, [[post(1, secs(101), hashtags=["a"]), post(2, secs(125), hashtags=["b"])],
                         [post(3, secs(126), hashtags=["b"])],
                         [post(4, secs(105), hashtags=["late"]), post(5, secs(50), hashtags=["gone"])],
                         [post(6, secs(300), hashtags=["z"])]])
    got = _run_counts(spark, src, 30, 10, "late_fixture")

    def t(s):
        return dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s)

    assert got == {(t(110), "#a", 1), (t(120), "#a", 1), (t(130), "#a", 1),
                   (t(130), "#b", 2), (t(140), "#b", 2), (t(150), "#b", 2), (t(130), "#late", 1)}


def _feed():
    """Posts in arrival order, some of them arriving late (times in seconds from a base)."""
    base = int(BASE.replace(tzinfo=dt.timezone.utc).timestamp())
    events = [(0, ["a", "b"]), (35, ["a"]), (20, ["b"]), (70, ["a"]), (5, ["c"]), (71, ["a", "a"]),
              (140, ["b"]), (90, ["c"]), (141, ["a"]), (30, ["late"]), (200, ["b"])]
    docs = [post(i + 1, (base + s) * 1000, hashtags=tags) for i, (s, tags) in enumerate(events)]
    return docs, base


def test_stream_equals_batch_replay(spark, tmp_path):
    docs, base = _feed()
    sentinel = post(999, (base + 100_000) * 1000, hashtags=["end"])  # closes every earlier window
    src = str(tmp_path / "feed")
    # Spark filters late rows with the previous micro-batch's watermark; an empty batch after
    # each record makes that the greatest event time of all earlier records.
    _write_batches(src, [b for d in docs + [sentinel] for b in ([d], [])])
    got = _run_counts(spark, src, 60, 10, "replay_stream")
    records = spark.read.schema(STREAM_SCHEMA).parquet(src)
    posts = prior_max(parse_posts(records), "event_time", ["arrival_time", "stream_partition", "stream_offset"])
    batch = late_windowed_counts(extract_entities(posts, True, keep=("event_time", "watermark")), 60, 10)
    limit = dt.datetime.fromtimestamp(base + 100_000, dt.timezone.utc).replace(tzinfo=None)
    want = {(r[0], r[1], r[2]) for r in batch.where(F.col("window_end") <= F.lit(limit)).collect()}
    assert got == want


def test_restart_from_checkpoint(spark, tmp_path):
    docs, base = _feed()
    sentinel = post(999, (base + 100_000) * 1000, hashtags=["end"])  # closes every earlier window
    src, out, ckpt = str(tmp_path / "feed"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        stream = read_record_files(spark, src, max_files=1)
        counts = stream_counts(feed_posts(stream), 60, 10)
        q = (counts.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
                   .outputMode("append").trigger(availableNow=True).start())
        q.awaitTermination()

    first, rest = docs[:5], docs[5:] + [sentinel]
    _write_batches(src, [[d] for d in first])
    run()
    _write_batches(src, [[d] for d in rest], start_offset=100)
    run()
    run()  # nothing new: nothing written twice
    resumed = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    whole = sorted(_run_counts(spark, src, 60, 10, "whole_run"))
    assert resumed == whole


def test_latest_top_state(spark, tmp_path):
    lines = [(1, "2025-03-02T23:10:20.000Z,#a,5"), (2, "2025-03-02T23:10:10.000Z,#b,9"),
             (3, "2025-03-02T23:10:20.000Z,#c,7"), (4, "bad,#d,1"), (5, "2025-03-02T23:10:30.000Z,#e,x")]
    src = str(tmp_path / "tops")
    os.makedirs(src)
    for mid, line in lines:
        path = os.path.join(src, f"m{mid}.parquet")
        pq.write_table(pa.table({"message_id": [mid], "line": [line]}), path)
        os.utime(path, (1_700_000_000 + mid, 1_700_000_000 + mid))
    stream = spark.readStream.schema("message_id long, line string").option("maxFilesPerTrigger", 1).parquet(src)
    q = (stream_latest_top(stream).writeStream.format("memory").queryName("held_top").outputMode("complete")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    held = spark.table("held_top").collect()
    batch = latest_top(parse_top_lines(spark.read.parquet(src))).collect()
    assert [(r["window_end"], [tuple(p) for p in r["top"]]) for r in held] == \
           [(r["window_end"], [tuple(p) for p in r["top"]]) for r in batch] == \
           [(dt.datetime(2025, 3, 2, 23, 10, 20), [("#a", 5)])]


def test_late_rows_are_reported(spark, tmp_path):
    from trendspark.streaming.live import LateRows
    src = str(tmp_path / "feed")
    _write_batches(src, [[post(1, 101_000, hashtags=["a"])], [post(2, 200_000, hashtags=["b"])], [],
                         [post(3, 105_000, hashtags=["late"])]])
    stream = read_record_files(spark, src, max_files=1)
    counts = stream_counts(feed_posts(stream), 30, 10)
    late = LateRows()
    spark.streams.addListener(late)
    q = (counts.writeStream.format("memory").queryName("late_report").outputMode("append")
               .trigger(availableNow=True).start())
    q.awaitTermination()
    deadline = time.time() + 30
    while not late.dropped[str(q.id)] and time.time() < deadline:  # progress events arrive a little later
        time.sleep(0.2)
    spark.streams.removeListener(late)
    assert late.dropped[str(q.id)] == 3  # one occurrence, late for its three windows
    assert not [r for r in spark.table("late_report").collect() if r["entity"] == "#late"]


def test_posts_without_entities_close_windows(spark, tmp_path):
    src = str(tmp_path / "feed")
    _write_batches(src, [[post(1, 101_000, hashtags=["a"])], [post(2, 900_000)], []])
    assert {(e, n) for _, e, n in _run_counts(spark, src, 10, 10, "closed_by_plain_post")} == {("#a", 1)}
