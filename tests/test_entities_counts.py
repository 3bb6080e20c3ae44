import datetime as dt

from tests.helpers import OPENING, matinee_posts, post, quoted
from trendspark.functions.entities import extract_entities, extract_sourced_entities, with_post_marker
from trendspark.functions.posts import parse_posts, post_rejects
from trendspark.operators import counts as C


def _posts(spark, docs):
    return parse_posts(spark.createDataFrame([(d,) for d in docs], "value string"))


def _counts(df):
    return {r["entity"]: r["count"] for r in df.collect()}


def test_counts_of_an_afternoon(spark):
    counts = _counts(C.count_entities(extract_entities(_posts(spark, matinee_posts()))))
    assert counts == {"#matinee": 2, "#popcorn": 2, "@usher_9": 2, "@box_office": 1, "#ταινια": 1}
    own = _counts(C.count_entities(extract_entities(_posts(spark, matinee_posts()), include_quoted=False)))
    assert own == counts | {"#popcorn": 1}


def test_sliding_windows_meet_between_posts(spark):
    """Windows of five minutes, a minute apart: posts two minutes apart share three of them."""
    occ = extract_entities(_posts(spark, matinee_posts()))
    for method in ("slots", "window"):
        found = {(r["entity"], r["window_end"].minute): r["count"] for r in C.sliding_counts(occ, 300, 60, method=method).collect()}
        assert {m: n for (e, m), n in found.items() if e == "#popcorn"} == {13: 1, 14: 1, 15: 2, 16: 2, 17: 2, 18: 1, 19: 1}
        assert {m: n for (e, m), n in found.items() if e == "#ταινια"} == dict.fromkeys(range(19, 24), 1)
        assert sum(found.values()) == 8 * 5


def test_slot_and_window_methods_agree(spark):
    occ = extract_entities(_posts(spark, matinee_posts() + [post(9, OPENING + 900_000, hashtags=["x"] * 3)]))
    a = C.sliding_counts(occ, 60, 20, method="slots").collect()
    b = C.sliding_counts(occ, 60, 20, method="window").collect()
    assert sorted(a) == sorted(b)


def test_totals_with_marker(spark):
    totals = {r["entity"]: (r["count"], r["as_of"]) for r in
              C.total_counts(with_post_marker(_posts(spark, matinee_posts()), keep=("event_time",))).collect()}
    assert totals["total_tweets"] == (5, dt.datetime(2025, 3, 3, 11, 18))
    assert totals["@usher_9"] == (2, dt.datetime(2025, 3, 3, 11, 16))


def test_case_repeats_nested_quotes_and_retweets(spark):
    doc = post(1, 1000, hashtags=["Tag", "TAG"],
               quoted=quoted(900, hashtags=["Q"], inner=quoted(800, hashtags=["Inner"])),
               retweeted={"id": 3, "entities": {"hashtags": [{"text": "Ignored"}]}})
    rows = [(r["entity"], r["source"]) for r in extract_sourced_entities(_posts(spark, [doc])).collect()]
    assert sorted(rows) == [("#q", "quoted"), ("#tag", "post"), ("#tag", "post")]


def test_unicode_lower_case(spark):
    doc = post(1, 1000, hashtags=["İSTANBUL", "ΣΚΗΝΗΣ", "Straße"])
    ents = sorted(r["entity"] for r in extract_entities(_posts(spark, [doc])).collect())
    assert ents == sorted(["#i̇stanbul", "#σκηνης", "#straße"])


def test_missing_and_null_fields(spark):
    docs = ['{"id": 1, "timestamp_ms": 5000, "entities": null}',
            '{"id": 2, "timestamp_ms": "5000", "entities": {"user_mentions": null}}',
            '{"id": 3, "timestamp_ms": "5000", "entities": {"hashtags": [{"text": null}, {"text": "ok"}]}}']
    rows = [r["entity"] for r in extract_entities(_posts(spark, docs)).collect()]
    assert rows == ["#ok"]


def test_tumbling_windows(spark):
    occ = extract_entities(_posts(spark, [post(1, 100_000, hashtags=["a"]), post(2, 109_999, hashtags=["a"]),
                                          post(3, 110_000, hashtags=["a"])]))
    rows = {(r["window_end"], r["count"]) for r in C.tumbling_counts(occ, 10).collect()}
    assert rows == {(dt.datetime(1970, 1, 1, 0, 1, 50), 2), (dt.datetime(1970, 1, 1, 0, 2), 1)}


def test_sliding_window_edges(spark):
    occ = extract_entities(_posts(spark, [post(1, 100_000, hashtags=["a"])]))
    ends = sorted(r["window_end"] for r in C.sliding_counts(occ, 30, 10).collect())
    assert [e.second + 60 * e.minute for e in ends] == [110, 120, 130]


def test_window_cutoffs(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 0, 0, s),) for s in (10, 20, 30)], "window_end timestamp")
    kept = sorted(r[0].second for r in C.windows_from(df, "2025-01-01 00:00:20").collect())
    assert kept == [20, 30]


def test_parse_error_modes(spark):
    import pytest
    from pyspark.errors import PySparkException
    raw = spark.createDataFrame([(post(1, 1000),), ("not json",)], "value string")
    kept = parse_posts(raw, on_error="keep").select("is_post").collect()
    assert [r[0] for r in kept] == [True, False]
    with pytest.raises(PySparkException):
        parse_posts(raw, on_error="fail").collect()
    with pytest.raises(ValueError):
        parse_posts(raw, on_error="ignore")


def test_only_single_strict_objects_are_posts(spark):
    good = '{"id": 1, "timestamp_ms": "5000", "text": "a } ] { b"}'
    values = [good, good + " \n", good + " trailing", good + " " + good, good + ", " + good, good + "] {}", good + "}",
              good.replace('"', "'"), '{"id": 2, "timestamp_ms": "1740960003000000000"}', "[" + good + "]"]
    raw = spark.createDataFrame(list(enumerate(values)), "n int, value string")
    assert sorted(r.n for r in parse_posts(raw).collect()) == [0, 1]
    rejects = {r.n: r.reason for r in post_rejects(raw).collect()}
    assert sorted(rejects) == list(range(2, 10)) and all(rejects.values())
    flags = parse_posts(raw, on_error="keep").select("n", "is_post").collect()
    assert {r.n for r in flags if r.is_post} == {0, 1}
