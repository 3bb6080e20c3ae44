"""Stateful streaming operators: early firing and the latest top list."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..functions.formats import parse_top_fields
from ..operators.counts import slot_end_ms

EARLY_OUTPUT = "window_end timestamp, entity string, count long, fired_at timestamp"
#: Occurrences by arrival time in microseconds; once the first one is certain, all that count are held under it.
EARLY_STATE = "arrivals array<long>, counts array<long>, fired boolean"


def _early_fire(fire_after: int):
    def fire(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        window_end, entity = key
        arrivals, counts, fired = state.get if state.exists else ([], [], False)
        if fired:
            return  # the mark stays without a timeout
        new = [b[["arrival", "n"]] for b in batches] if not state.hasTimedOut else []
        held = pd.concat([pd.DataFrame({"arrival": arrivals, "n": counts}, dtype="int64"), *new]).groupby("arrival")["n"].sum()
        first = int(held.index.min())
        held = held[held.index < first + fire_after]  # later ones are discarded
        seen = state.getCurrentWatermarkMs() * 1000
        if first + fire_after <= seen:
            yield pd.DataFrame({"window_end": [window_end], "entity": [entity], "count": [int(held.sum())],
                                "fired_at": [pd.Timestamp(first + fire_after, unit="us")]})
            state.update(([], [], True))
            return
        if first <= seen:
            state.update(([first], [int(held.sum())], False))
        else:
            state.update((held.index.tolist(), held.tolist(), False))
        state.setTimeoutTimestamp(-(-(first + fire_after) // 1000))
    return fire


def stream_early_counts(entities: DataFrame, size: int = 600, slide: int = 10, fire_after_seconds: int = 60,
                        time: str = "event_time", arrival: str = "arrival_time") -> DataFrame:
    """Sliding counts fired once per window and entity, ``fire_after_seconds`` after its first element arrived.

    Time is what the column ``arrival`` says, which must carry a watermark:
    the result depends on when records arrived, not on how micro-batches cut
    the stream or when they run.  Elements that arrived from that moment on are
    discarded, however late they are read; a mark that the window has fired
    stays in the state for good.  A window fires once the watermark reaches its
    moment, so the last ones wait for further records.
    """
    slide_ms, n = slide * 1000, size // slide
    first = slot_end_ms(F.col(time), slide_ms)
    ends = F.sequence(first, first + F.lit((n - 1) * slide_ms), F.lit(slide_ms))
    keyed = entities.select(F.explode(F.transform(ends, lambda e: F.timestamp_millis(e))).alias("window_end"), "entity", arrival,
                            F.unix_micros(arrival).alias("arrival"), F.lit(1).cast("long").alias("n"))
    return keyed.groupBy("window_end", "entity").applyInPandasWithState(
        _early_fire(fire_after_seconds * 1_000_000), EARLY_OUTPUT, EARLY_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def stream_latest_top(lines: DataFrame, order: str = "message_id") -> DataFrame:
    """The held top list of a stream of top lines: greatest window end, first arrival on ties.

    A global ``max_by`` aggregate kept as state (complete mode); the arrival
    order is part of the key, so out-of-order delivery cannot let a later
    list with an equal end replace the held one.
    """
    parsed = lines.select(order, parse_top_fields(F.col("line")).alias("p")).where(F.col("p").isNotNull())
    key = F.struct(F.col("p.window_end"), (-F.col(order)).alias("first"))
    return (parsed.agg(F.max_by(F.col("p"), key).alias("held"))
                  .select("held.window_end", "held.top"))
