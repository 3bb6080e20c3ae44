import datetime as dt
import json
import random


from trendspark.operators.lateness import dropped_windows, prior_max


def test_prior_max_matches_brute_force(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 10**6), rnd.choice([None, rnd.randint(0, 1000)])) for i in range(400)]
    rnd.shuffle(rows)
    df = spark.createDataFrame(rows, "k long, arrival long, v long")
    got = {r["k"]: r["watermark"] for r in prior_max(df, "v", ["arrival", "k"], block=50).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    best = None
    for k, _, v in ordered:
        assert got[k] == best, k
        if v is not None:
            best = v if best is None else max(best, v)


def test_dropped_window_count(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1, 0, 1, 45), dt.datetime(1970, 1, 1, 0, 2, 6)),
                                (dt.datetime(1970, 1, 1, 0, 1, 45), None),
                                (dt.datetime(1970, 1, 1, 0, 1, 45), dt.datetime(1970, 1, 1, 1, 0, 0))],
                               "event_time timestamp, watermark timestamp")
    got = [r[0] for r in df.select(dropped_windows("event_time", "watermark", 30, 10)).collect()]
    assert got == [2, 0, 3]


def _brute_fill(start, stop, points, step=10, holdback=180):
    g = (start // step) * step + step
    limit = (stop // step) * step - holdback
    v0, t0, n = 0, g, g
    out = []
    for t1, v1 in sorted(points):
        x = n
        while x < t1:
            out.append((x, int((v0 * (t1 - x) + v1 * (x - t0)) / (t1 - t0)), False))
            x += step
        out.append((t1, v1, True))
        v0, t0, n = v1, t1, t1 + step
    x = n
    while x < limit:
        out.append((x, 0, False))
        x += step
    return out


def _stored(spark, copies):
    """Made-up counts of one entity at two times, each stored ``copies`` times."""
    rows = [("#a", dt.datetime(1970, 1, 1, 0, m), m) for m in (1, 2) for _ in range(copies)]
    return spark.createDataFrame(rows, "entity string, timestamp timestamp, frequency long")
