"""Exact round trips over generated values: message encoding and count lines."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendspark.functions.formats import format_counts, parse_count_lines
from trendspark.functions.messages import decode_payload, encode_payload

TEXTS = st.lists(st.text(max_size=300), min_size=1, max_size=20)
NAMES = st.text(alphabet=st.characters(blacklist_characters=",\r\n", blacklist_categories=("Cs",)), min_size=1,
                max_size=30)
ROWS = st.lists(st.tuples(NAMES, st.integers(min_value=0, max_value=2**62),
                          st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2100, 1, 1))),
                min_size=1, max_size=20)
SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(texts=TEXTS, url_safe=st.booleans())
def test_decoding_inverts_encoding(spark, texts, url_safe):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    back = df.select("t", decode_payload(encode_payload(F.col("t"), url_safe)).alias("b")).collect()
    assert all(r["t"] == r["b"] for r in back)


@SLOW
@given(rows=ROWS)
def test_parsing_inverts_count_formatting(spark, rows):
    rows = [(e, c, t.replace(microsecond=0)) for e, c, t in rows]
    df = spark.createDataFrame([(i, e, t, c) for i, (e, c, t) in enumerate(rows)],
                               "message_id long, entity string, window_end timestamp, count long")
    lines = df.select("message_id", format_counts(df).alias("line"))
    back = {r["message_id"]: (r["entity"], r["frequency"], r["timestamp"]) for r in parse_count_lines(lines).collect()}
    assert back == {i: (e, c, t) for i, (e, c, t) in enumerate(rows)}
