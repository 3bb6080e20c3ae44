import datetime as dt

from pyspark.sql import functions as F

from trendspark.functions import words as W
from trendspark.functions.formats import parse_count_lines, parse_top_lines, format_counts
from trendspark.functions.messages import decode_payload, encode_payload
from trendspark.functions.terms import load_terms
from trendspark.operators.filters import filter_entities, filter_tracked
from trendspark.operators.ranking import latest_top
from trendspark.sources.store import upsert_counts


def test_count_line_rules(spark):
    lines = spark.createDataFrame([
        (1, "2025-03-02T23:10:40.000Z,#a,3"), (2, "2025-03-02T23:10:40.000Z,#a,x"),
        (3, "2025-03-02T23:10:40.000Z,#a,extra,4"), (4, "garbage,#a,3"), (5, "2025-03-02T23:10:50.000Z,#b, 7\r"),
        (6, "2025-03-02T23:10:50.000Z,#b,3.0"), (7, "2025-03-02T23:10:50.000Z,#b,"), (8, ",#b,4")],
        "message_id long, line string")
    got = {r["message_id"]: (r["entity"], r["frequency"]) for r in parse_count_lines(lines).collect()}
    assert got == {1: ("#a", 3), 2: ("#a", 0), 5: ("#b", 7), 6: ("#b", 0), 7: ("#b", 0)}
    rejects = {r["message_id"] for r in parse_count_lines(lines, rejects=True).collect()}
    assert rejects == {3, 4, 8}


def test_count_lines_round_trip(spark):
    rows = spark.createDataFrame([("#a", dt.datetime(2025, 3, 2, 23, 10, 40), 3), ("@b_c", dt.datetime(2025, 1, 1), 0)],
                                 "entity string, window_end timestamp, count long")
    lines = rows.select(F.monotonically_increasing_id().alias("message_id"), format_counts(rows).alias("line"))
    back = sorted((r["entity"], r["timestamp"], r["frequency"]) for r in parse_count_lines(lines).collect())
    assert back == sorted((r[0], r[1], r[2]) for r in rows.collect())


def test_top_line_rules(spark):
    lines = spark.createDataFrame([
        (1, "2025-03-02T23:10:40.000Z,#a,2,#b"), (2, "2025-03-02T23:10:40.000Z,#a,2,#b,x"),
        (3, "2025-03-02T23:10:40.000Z"), (4, "bad,#a,1"), (5, "2025-03-02T23:10:50.000Z,#a, 5 ,#b,4\r")],
        "message_id long, line string")
    got = {r["message_id"]: [(p["entity"], p["count"]) for p in r["top"]] for r in parse_top_lines(lines).collect()}
    assert got == {1: [("#a", 2)], 3: [], 5: [("#a", 5), ("#b", 4)]}


def test_latest_top_first_arrival_wins(spark):
    tops = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 0, 0, 20), [("#a", 1)]),
                                  (2, dt.datetime(2025, 1, 1, 0, 0, 10), [("#b", 1)]),
                                  (3, dt.datetime(2025, 1, 1, 0, 0, 20), [("#c", 1)])],
                                 "message_id long, window_end timestamp, top array<struct<entity:string,count:long>>")
    row = latest_top(tops).collect()
    assert len(row) == 1 and row[0]["top"][0]["entity"] == "#a"
    assert latest_top(tops.limit(0)).count() == 0


def test_base64_round_trip_and_rejects(spark):
    df = spark.createDataFrame([("{\"text\":\"café ✓ ??>>\"}",), ("",)], "t string")
    enc = df.select("t", encode_payload(F.col("t")).alias("d"))
    assert all("\n" not in r["d"] and "+" not in r["d"] and "/" not in r["d"] for r in enc.collect())
    back = enc.select("t", decode_payload(F.col("d")).alias("b")).collect()
    assert all(r["t"] == r["b"] for r in back)
    odd = spark.createDataFrame([("YWJj",), ("YWJ",), ("YQ",), ("Y",), ("YW*j",), ("//79",), ("YW\nJj",), (None,),
                                 ("YQ===",)], "d string")
    got = [r[0] for r in odd.select(decode_payload(F.col("d"))).collect()]
    assert got == ["abc", "ab", "a", None, None, None, "abc", None, None]


def _lists(spark):
    return spark.createDataFrame([("deny", "deny", "#A, #b,,#c"), ("none", "deny", None)],
                                 "list_name string, kind string, terms string")


def test_deny_and_allow_lists(spark):
    ents = spark.createDataFrame([("#a", 1), ("#b", 2), ("#c", 3), ("#d", 4)], "entity string, count long")
    deny = load_terms(_lists(spark), "deny")
    assert sorted(r[0] for r in filter_entities(ents, deny).collect()) == ["#b", "#d"]
    assert sorted(r[0] for r in filter_entities(ents, deny, keep=True).collect()) == ["#a", "#c"]
    none = load_terms(_lists(spark), "none")
    assert filter_entities(ents, none).count() == 4 and filter_entities(ents, none, keep=True).count() == 4


def test_long_lists_filter_like_short_ones(spark, tmp_path):
    terms = ",".join(["#A"] + [f"#x{i}" for i in range(60_000)])
    long = load_terms(spark.createDataFrame([("long", terms)], "list_name string, terms string"), "long")
    assert len(long.terms) == 60_001
    rows = [(1, ["#b", "#a"]), (2, ["#b"]), (3, None), (4, ["#X59999"])]
    posts = spark.createDataFrame(rows, "id int, ents array<string>")
    assert sorted(r.id for r in filter_tracked(posts, "ents", long).collect()) == [1, 4]
    posts.write.parquet(str(tmp_path / "posts"))
    stream = filter_tracked(spark.readStream.schema(posts.schema).parquet(str(tmp_path / "posts")), "ents", long)
    q = stream.writeStream.format("memory").queryName("tracked_by_long_list").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(r.id for r in spark.table("tracked_by_long_list").collect()) == [1, 4]


def test_upsert_replaces_every_stored_row(spark):
    stored = spark.createDataFrame([("#a", dt.datetime(2025, 1, 1, 0, 0, 10), 1), ("#a", dt.datetime(2025, 1, 1, 0, 0, 10), 1),
                                    ("#b", dt.datetime(2025, 1, 1, 0, 0, 10), 5)], "entity string, timestamp timestamp, frequency long")
    upd = spark.createDataFrame([("#a", dt.datetime(2025, 1, 1, 0, 0, 10), 4)], "entity string, timestamp timestamp, frequency long")
    once = upsert_counts(stored, upd)
    assert sorted((r[0], r[2]) for r in once.collect()) == [("#a", 4), ("#b", 5)]
    twice = upsert_counts(once, upd)
    assert sorted(twice.collect()) == sorted(once.collect())


def test_words_and_blank_lines(spark):
    texts = ["rock'n'roll at 9pm—O'Neill's encore", "\u00a0\n\r\n--\r", "été_2025", None, "\x01\t \x1f", "A-B-a\n\n'quoted'"]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    words = {i: [] for i in range(len(texts))}
    for r in W.extract_text_words(df, keep=("id",)).collect():
        words[r["id"]].append(r["word"])
    assert words == {0: ["rock'n'roll", "at", "pm", "O'Neill's", "encore"], 1: [], 2: ["t"], 3: [], 4: [], 5: ["A", "B", "a", "'quoted'"]}
    lines = W.text_lines(df)
    assert W.count_blank_lines(lines).first()[0] == 4  # two in the second text, one each in the last two
    said = spark.createDataFrame([("cut! Cut! cut",), ("it's a wrap, it's",)], "line string")
    assert {r["word"]: r["count"] for r in W.count_words(said).collect()} == {"cut": 2, "Cut": 1, "it's": 2, "a": 1, "wrap": 1}


def test_replace_counts_rewrites_only_touched_days(spark, tmp_path):
    from trendspark.sources.store import create_count_table, replace_counts
    table = "counts_under_test"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_count_table(spark, table)
    t1, t2 = dt.datetime(2025, 3, 1, 10, 0, 10), dt.datetime(2025, 3, 2, 10, 0, 10)
    spark.createDataFrame([(1, "#a", t1, 1, t1.date()), (2, "#a", t1, 1, t1.date()), (3, "#b", t1, 5, t1.date()),
                           (4, "#a", t2, 9, t2.date())],
                          "count_key long, entity string, timestamp timestamp, frequency long, day date") \
         .write.insertInto(table)
    upd = spark.createDataFrame([(10, "#a", t1, 4)], "message_id long, entity string, timestamp timestamp, frequency long")
    report = replace_counts(spark, table, upd, str(tmp_path / "stage1"))
    assert (report.deleted, report.inserted) == (2, 1)
    rows = sorted((r["entity"], r["timestamp"], r["frequency"]) for r in spark.table(table).collect())
    assert rows == [("#a", t1, 4), ("#a", t2, 9), ("#b", t1, 5)]
    keys = [r["count_key"] for r in spark.table(table).collect()]
    assert len(set(keys)) == 3 and max(keys) == 5
    replace_counts(spark, table, upd, str(tmp_path / "stage2"))
    again = sorted((r["entity"], r["timestamp"], r["frequency"]) for r in spark.table(table).collect())
    assert again == rows
    spark.sql(f"DROP TABLE {table}")


def test_push_bodies(spark):
    import json
    import urllib.parse
    from trendspark.functions.messages import decode_push
    # a made-up push delivery: URL-encoded JSON with a base64 payload holding '+' and '/'
    msg = {"message": {"data": "a+b/c==", "attributes": {"timestamp_ms": "5"}, "message_id": "7"}, "subscription": "s"}
    body = urllib.parse.quote(json.dumps(msg), safe="+") + "=="
    row = spark.createDataFrame([(body,), ("%zz",)], "b string").select(decode_push(F.col("b")).alias("m")).collect()
    assert row[0]["m"]["data"] == "a+b/c==" and row[0]["m"]["attributes"]["timestamp_ms"] == "5"
    assert row[1]["m"] is None
