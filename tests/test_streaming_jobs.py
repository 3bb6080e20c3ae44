"""The streaming jobs end to end on small message and record folders."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import post
from tests.test_streaming import _write_batches
from trendspark.functions.entities import extract_entities
from trendspark.functions.messages import encode_payload, time_attributes
from trendspark.functions.terms import TermList
from trendspark.sources.archive import create_archive
from trendspark.sources.streams import read_messages, read_record_files
from trendspark.streaming.live import feed_posts, message_posts, run_live
from trendspark.streaming.loaders import run_archiver, run_count_appender

NOW = dt.datetime(2025, 3, 2, 12, 0, 0)


def _ms(seconds):
    return int((NOW + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)


def _envelopes(spark, folder, docs):
    rows = [(str(i + 1), NOW + dt.timedelta(seconds=i), d, t) for i, (d, t) in enumerate(docs)]
    df = spark.createDataFrame(rows, "message_id string, publish_time timestamp, doc string, t long")
    msgs = df.select("message_id", "publish_time", encode_payload(F.col("doc")).alias("data"),
                     time_attributes(F.timestamp_millis("t")).alias("attributes"))
    msgs = msgs.unionByName(msgs.limit(1))  # a redelivered copy
    msgs.coalesce(1).write.parquet(folder)


def test_live_job_publishes_three_topics_once(spark, tmp_path):
    docs = [(post(1, _ms(0), hashtags=["gala", "skip"]), _ms(0)), (post(2, _ms(5), mentions=["host"]), _ms(5)),
            (post(3, _ms(900), hashtags=["gala"]), _ms(900))]
    src = str(tmp_path / "msgs")
    _envelopes(spark, src, docs)
    out = {k: str(tmp_path / k) for k in ("counts", "tops", "totals")}
    deny = TermList("deny", ("#skip",))

    def run():
        posts = message_posts(read_messages(spark, src))
        q1, q2 = run_live(posts, out["counts"], out["tops"], out["totals"], str(tmp_path / "ckpt"), deny,
                          trigger={"availableNow": True}, totals_trigger={"availableNow": True})
        q1.awaitTermination()
        q2.awaitTermination()

    run()
    run()  # a restart with nothing new publishes nothing again
    counts = [r[0] for r in spark.read.text(out["counts"]).collect()]
    assert "2025-03-02T12:00:10.000Z,#gala,1" in counts and "2025-03-02T12:00:10.000Z,#skip,1" in counts
    assert len(counts) == len(set(counts)) == 60 * 3
    tops = [r[0] for r in spark.read.text(out["tops"]).collect()]
    assert "2025-03-02T12:00:10.000Z,#gala,1,@host,1" in tops and not any("#skip" in t for t in tops)
    totals = sorted(r[0] for r in spark.read.text(out["totals"]).collect())
    assert totals == sorted(["2025-03-02T12:15:00.000Z,#gala,2", "2025-03-02T12:00:00.000Z,#skip,1",
                             "2025-03-02T12:00:05.000Z,@host,1", "2025-03-02T12:15:00.000Z,total_tweets,3"])
    fresh = message_posts(read_messages(spark, src))
    for q in run_live(fresh, out["counts"], out["tops"], out["totals"], str(tmp_path / "new"), deny,
                      trigger={"availableNow": True}, totals_trigger={"availableNow": True}):
        q.awaitTermination()
    assert spark.read.text(out["counts"]).count() == 2 * len(counts)  # a run with a new checkpoint publishes anew


def test_archiver_skips_archived_and_repeated_ids(spark, tmp_path):
    table = "archive_under_test"
    archive = create_archive(spark, table, force=True)
    assert archive.count() == 0
    spark.sql(f"INSERT INTO {table} VALUES (1, TIMESTAMP '2025-03-02 12:00:00', 'a', false, false, 'x', '{{}}', DATE '2025-03-02')")
    src = str(tmp_path / "feed")
    docs = [post(1, _ms(0), hashtags=["Gala"]), post(2, _ms(1), hashtags=["other"]), post(3, _ms(2), hashtags=["GALA"]),
            post(3, _ms(2), hashtags=["GALA"])]
    _write_batches(src, [docs[:2], docs[2:], [docs[2]]])  # post 3 twice in one batch, then again later
    track = TermList("track", ("#gala",))
    for _ in range(2):  # the second run resumes from the checkpoint and writes nothing
        q = run_archiver(read_record_files(spark, src, max_files=1), table, track, str(tmp_path / "ckpt"),
                         trigger={"availableNow": True})
        q.awaitTermination()
    ids = sorted(r[0] for r in spark.table(table).collect())
    assert ids == [1, 3]
    create_archive(spark, table, force=True)


def test_count_appender_keys_and_restart(spark, tmp_path):
    src = str(tmp_path / "lines")
    os.makedirs(src)
    lines = [(10, "counts", "2025-03-02T12:00:10.000Z,#a,3"), (11, "counts", "bad"), (12, "tops", "x"),
             (13, "counts", "2025-03-02T12:00:10.000Z,#a,x")]
    pq.write_table(pa.table({"message_id": [m for m, _, _ in lines], "topic": [t for _, t, _ in lines],
                             "line": [l for _, _, l in lines]}), os.path.join(src, "a.parquet"))
    table = str(tmp_path / "counts")
    stream = spark.readStream.schema("message_id long, topic string, line string").parquet(src)

    def run(name):
        q = run_count_appender(stream, table, str(tmp_path / name), trigger="1 second")
        q.processAllAvailable()
        q.stop()

    def rows():
        found = [(r["count_key"], r["entity"], r["frequency"]) for r in spark.read.parquet(table).collect()]
        assert len({k for k, _, _ in found}) == len(found)
        return sorted(x[1:] for x in found)

    run("one")
    run("one")
    assert rows() == [("#a", 0), ("#a", 3)]
    run("two")  # another loader appends the lines under keys of its own
    assert rows() == [("#a", 0), ("#a", 0), ("#a", 3), ("#a", 3)]

    # as after a stop of the first loader within its batch: one row is stored, the batch is not noted as done
    kept = spark.read.parquet(table).collect()
    lost = max((r for r in kept if r["frequency"] == 3), key=lambda r: r["count_key"])
    owner = next(n for n in ("one", "two") if int(spark.read.text(str(tmp_path / n / "next_keys/first")).first()[0]) == lost["count_key"])
    again = str(tmp_path / "again")
    spark.createDataFrame([r for r in kept if r != lost], spark.read.parquet(table).schema).write.parquet(again)
    os.rename(tmp_path / owner / "next_keys/0", tmp_path / "set_aside")
    for name in ("0", ".0.crc"):
        os.rename(tmp_path / owner / "commits" / name, tmp_path / f"commit{name}")
    table = again
    run(owner)
    assert rows() == [("#a", 0), ("#a", 0), ("#a", 3), ("#a", 3)]


def test_ingest_publishes_tracked_posts_as_messages(spark, tmp_path):
    from trendspark.functions.messages import decode_payload
    from trendspark.streaming.loaders import run_ingest
    src = str(tmp_path / "feed")
    docs = [post(1, _ms(0), hashtags=["Gala"]), post(2, _ms(1), hashtags=["other"]),
            post(3, _ms(2), quoted={"entities": {"hashtags": [{"text": "GALA"}]}}), "not a post"]
    _write_batches(src, [docs])
    out = str(tmp_path / "msgs")
    q = run_ingest(read_record_files(spark, src), TermList("track", ("#gala",)), out, str(tmp_path / "ckpt"),
                   trigger={"availableNow": True})
    q.awaitTermination()
    got = spark.read.parquet(out).select("message_id", decode_payload(F.col("data")).alias("doc"),
                                         F.col("attributes")["timestamp_ms"].alias("t")).collect()
    assert sorted((r["message_id"], r["doc"], r["t"]) for r in got) == \
        [("1", docs[0], str(_ms(0))), ("3", docs[2], str(_ms(2)))]


def test_broker_counts_to_console(spark, tmp_path, monkeypatch):
    from trendspark.sources import sinks
    from trendspark.streaming.live import run_broker_counts

    class Logged:  # tasks print to logs of their own, which a test cannot read; these write files instead
        def process(self, row, folder=str(tmp_path)):
            with open(f"{folder}/log-{os.getpid()}", "a") as log:
                print(row[0], file=log)

    monkeypatch.setattr(sinks, "PrintedLines", Logged)
    src = str(tmp_path / "feed")
    _write_batches(src, [[post(1, _ms(0), hashtags=[f"a{i}" for i in range(50)])], [post(2, _ms(100), hashtags=["b"])]])
    q = run_broker_counts(read_record_files(spark, src, max_files=1), str(tmp_path / "ckpt"),
                          trigger={"availableNow": True})
    q.awaitTermination()
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "log*")).collect()) == sorted(f"#a{i},1" for i in range(50))


def test_message_sink_batch_and_stream(spark, tmp_path):
    from trendspark.functions.messages import decode_payload
    from trendspark.sources.sinks import to_messages, write_messages
    docs = spark.createDataFrame([(post(1, _ms(0)), NOW)], "doc string, t timestamp")
    write_messages(to_messages(docs, "doc", "t"), str(tmp_path / "batch"))
    src = str(tmp_path / "feed")
    _write_batches(src, [[post(2, _ms(1))]])
    stream = feed_posts(read_record_files(spark, src))
    q = write_messages(to_messages(stream, "value", "event_time"), str(tmp_path / "stream"), str(tmp_path / "ckpt"))
    q.processAllAvailable()
    q.stop()
    for folder, pid in (("batch", 1), ("stream", 2)):
        got = spark.read.json(str(tmp_path / folder)).select(decode_payload(F.col("data")).alias("d"),
                                                             F.col("attributes.timestamp_ms").alias("t")).collect()
        assert [(r["d"], r["t"]) for r in got] == [(post(pid, _ms(pid - 1)), str(_ms(pid - 1)))]


def test_bounded_message_dedupe(spark, tmp_path):
    docs = [(post(1, _ms(0), hashtags=["a"]), _ms(0)), (post(2, _ms(5), hashtags=["b"]), _ms(5))]
    src = str(tmp_path / "msgs")
    _envelopes(spark, src, docs)  # holds one redelivered copy
    posts = message_posts(read_messages(spark, src), dedupe_within="1 hour")
    q = (posts.select("message_id").writeStream.format("memory").queryName("bounded_dedupe").outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    assert sorted(r[0] for r in spark.table("bounded_dedupe").collect()) == ["1", "2"]


def test_message_archiver(spark, tmp_path):
    from trendspark.streaming.loaders import run_message_archiver
    table = "message_archive_under_test"
    create_archive(spark, table, force=True)
    spark.sql(f"INSERT INTO {table} VALUES (1, TIMESTAMP '2025-03-02 12:00:00', 'a', false, false, 'x', '{{}}', DATE '2025-03-02')")
    docs = [(post(1, _ms(0)), _ms(0)), (post(2, _ms(5), user=None), _ms(5)), (post(3, _ms(6), reply=0), _ms(6))]
    src = str(tmp_path / "msgs")
    _envelopes(spark, src, docs)  # message 1 is redelivered once
    for _ in range(2):
        q = run_message_archiver(read_messages(spark, src), table, str(tmp_path / "ckpt"), trigger={"availableNow": True})
        q.awaitTermination()
    rows = sorted((r["id"], r["author_name"], r["is_reply"]) for r in spark.table(table).collect())
    assert rows == [(1, "a", False), (2, "", False), (3, "someone", False)]
    create_archive(spark, table, force=True)


def test_count_replacer(spark, tmp_path):
    from trendspark.sources.store import create_count_table
    from trendspark.streaming.loaders import run_count_replacer
    table = "replaced_by_stream"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_count_table(spark, table)
    at = NOW + dt.timedelta(seconds=10)
    spark.createDataFrame([(1, "#a", at, 1, at.date()), (2, "#a", at, 2, at.date()), (3, "#b", at, 5, at.date())],
                          "count_key long, entity string, timestamp timestamp, frequency long, day date").write.insertInto(table)
    src = str(tmp_path / "lines")
    os.makedirs(src)
    stream_schema = "message_id long, topic string, line string"
    stream = spark.readStream.schema(stream_schema).option("maxFilesPerTrigger", 1).parquet(src)
    for n, count in ((10, 7), (11, 9)):  # two batches replace the same key
        spark.createDataFrame([(n, "counts", f"2025-03-02T12:00:10.000Z,#a,{count}"), (n + 5, "tops", "x")], stream_schema) \
             .coalesce(1).write.mode("append").parquet(src)
        run_count_replacer(stream, table, str(tmp_path / "stage"), str(tmp_path / "ckpt"),
                           trigger={"availableNow": True}).awaitTermination()
        rows = sorted((r["entity"], r["frequency"]) for r in spark.table(table).collect())
        assert rows == [("#a", count), ("#b", 5)]
    spark.sql(f"DROP TABLE {table}")
