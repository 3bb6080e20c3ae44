"""Jobs over the live feeds: broker records (``post_stream``) and queue messages (``post_envelopes``).

The streaming jobs in :mod:`trendspark.streaming` run these computations
continuously.  The functions here compute the same results over a stored
feed, replaying the arrival order exactly: a record's watermark is the
greatest event time among the records that arrived before it, and an
occurrence counts only in windows ending after it.  At the end of the input
every window closes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.entities import POST_MARKER, entity_array, extract_entities, with_post_marker
from ..functions.formats import format_counts, format_top
from ..functions.messages import encode_payload, decode_messages as unwrap, time_attributes
from ..functions.posts import archive_row, is_repost, millis_to_time, post_if_valid, post_rejects
from ..operators import counts as C
from ..operators.filters import filter_entities, filter_tracked
from ..operators.lateness import dropped_windows, late_windowed_counts, prior_max
from ..operators.ranking import top_entities as rank_top
from ..sources.archive import created_between, new_posts
from ..session import materialize
from ..sources.tables import read_table
from . import settings as S
from .inputs import (MESSAGE_ORDER, STREAM_ORDER, message_posts, stream_posts, stream_records, terms,
                     unique_messages)

FEED_KEY = ("stream_partition", "stream_offset")


# Broker records -----------------------------------------------------------------------------

def parse_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that are posts, with exact ids and event times."""
    return stream_posts(spark, folder).select(*FEED_KEY, "id", "event_time", "screen_name", "value")


def post_parse_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that are not posts, each with a reason."""
    return post_rejects(stream_records(spark, folder), "value").select(
        *FEED_KEY, "arrival_time", "value", "reason")


def archive_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed post flattened into the seven archive columns."""
    posts = stream_posts(spark, folder)
    return posts.select(*FEED_KEY, *archive_row(F.col("post"), F.col("event_time"), F.col("value")))


def original_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Feed posts that are not retweets."""
    return stream_posts(spark, folder).where(~is_repost(F.col("post"))).select(*FEED_KEY, "id")


def tracked_feed_posts(spark: SparkSession, folder: str) -> DataFrame:
    posts = stream_posts(spark, folder).withColumn("_ents", entity_array(F.col("post"), True))
    return filter_tracked(posts, "_ents", terms(spark, folder, S.TRACK_LIST))


def publish_tracked_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked feed posts wrapped as queue messages with their event time attribute."""
    return tracked_feed_posts(spark, folder).select(
        *FEED_KEY, "id", encode_payload(F.col("value")).alias("data"),
        time_attributes(F.col("event_time")).alias("attributes"))


def entity_count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Unwindowed count of every feed entity, as ``entity,count`` lines."""
    counts = C.count_entities(extract_entities(stream_posts(spark, folder), True))
    return counts.select("entity", "count", format_counts(counts, None).alias("line"))


def stream_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Final running totals of the feed: per entity plus ``total_tweets``."""
    return C.total_counts(with_post_marker(stream_posts(spark, folder), keep=("event_time",)))


def watermarked_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed posts with the watermark in force when each arrived.

    Only the arrival order, the event time and the entity array go on, so the
    stored intermediate is narrow.
    """
    posts = stream_posts(spark, folder).select(
        *STREAM_ORDER, "event_time", entity_array(F.col("post"), True).alias("entities"))
    return prior_max(posts, "event_time", STREAM_ORDER)


def _occurrences(posts: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    return posts.select(*keep, F.explode("entities").alias("entity"))


def feed_window_counts(spark: SparkSession, folder: str, size: int, slide: int) -> DataFrame:
    posts = watermarked_feed(spark, folder)
    return late_windowed_counts(_occurrences(posts, ("event_time", "watermark")), size, slide)


def stream_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window counts of the feed under the arrival-order watermark."""
    return feed_window_counts(spark, folder, S.WINDOW_SIZE, S.WINDOW_SLIDE)


def stream_top(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 of each closed window of the feed, deny-listed entities removed."""
    counts = filter_entities(stream_window_counts(spark, folder), terms(spark, folder, S.DENY_LIST))
    return rank_top(counts, S.TOP_K)


def kafka_tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """10-second tumbling counts of the feed, with the ``entity,count`` lines logged."""
    counts = feed_window_counts(spark, folder, S.TUMBLING_SIZE, S.TUMBLING_SIZE)
    return counts.select("window_end", "entity", "count", format_counts(counts, None).alias("line"))


def late_row_report(spark: SparkSession, folder: str) -> DataFrame:
    """Entity occurrences that lost windows because they arrived after the watermark."""
    posts = watermarked_feed(spark, folder)
    occ = _occurrences(posts, (*FEED_KEY, "event_time", "watermark"))
    lost = dropped_windows("event_time", "watermark", S.WINDOW_SIZE, S.WINDOW_SLIDE)
    return (occ.withColumn("windows_dropped", lost).where(F.col("windows_dropped") >= 1)
               .select(*FEED_KEY, "entity", "event_time", "watermark", "windows_dropped"))


def _early_slots(posts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Occurrences per event slot, arrival time and entity, and the first arrivals of each entity's windows.

    The slots are stored once.  The windows of an entity that end in one
    block of time are one row: ``_windows`` lists their ``end`` and ``first``.
    """
    occ = extract_entities(posts, True, keep=("event_time", "arrival_time"))
    slot = C.slot_end_ms(F.col("event_time"), S.WINDOW_SLIDE * 1000).alias("_slot")
    slots = materialize(occ.groupBy(slot, "arrival_time", "entity").agg(F.count(F.lit(1)).alias("_n")))
    first = slots.groupBy("_slot", "entity").agg(F.min("arrival_time").alias("_first"))
    blocks = (first.select("entity", F.explode(_window_blocks()).alias("_block"), F.struct("_slot", "_first").alias("_at"))
                   .groupBy("entity", "_block").agg(F.collect_list("_at").alias("_slots")))
    slide_ms, size_ms = S.WINDOW_SLIDE * 1000, S.WINDOW_SIZE * 1000
    start = F.col("_block") * size_ms

    def window(end: Column) -> Column:
        inside = F.filter("_slots", lambda s: (s["_slot"] <= end) & (s["_slot"] > end - size_ms))
        return F.struct(end.alias("end"), F.array_min(F.transform(inside, lambda s: s["_first"])).alias("first"))

    windows = F.transform(F.sequence(start, start + (size_ms - slide_ms), F.lit(slide_ms)), window)
    return slots, blocks.select("entity", "_block", F.filter(windows, lambda w: w["first"].isNotNull()).alias("_windows"))


def _last_end() -> Column:
    """End of the last window that holds ``_slot``; the first ends with the slot."""
    return F.col("_slot") + F.lit((S.WINDOW_SIZE - S.WINDOW_SLIDE) * 1000)


def _window_ends() -> Column:
    return F.sequence(F.col("_slot"), _last_end(), F.lit(S.WINDOW_SLIDE * 1000))


def _window_blocks() -> Column:
    """The one or two window-long blocks of time in which the windows of ``_slot`` end."""
    size_ms = S.WINDOW_SIZE * 1000
    return F.sequence(F.floor(F.col("_slot") / size_ms), F.floor(_last_end() / size_ms))


def early_counts(posts: DataFrame) -> DataFrame:
    """Sliding counts fired once, one minute after each window's first element per entity.

    Per window and entity, ``f`` is the earliest arrival of a contributing
    record; occurrences arriving before ``f + 60 s`` count.  Occurrences meet
    the first arrivals by entity and block of time, and are spread only over
    the windows that count them.  Both sides grow with the feed, and Spark
    takes them for small, so the join is always a sorted one: no side is
    gathered on the driver.  Adaptive execution splits it where a tag is in a
    third of all posts, and the final sum is combined map-side.
    """
    slots, windows = _early_slots(posts)
    near = slots.select("entity", F.explode(_window_blocks()).alias("_block"), "_slot", "arrival_time", "_n")
    counted = F.filter("_windows", lambda w: (w["end"] >= F.col("_slot")) & (w["end"] <= _last_end()) & (
        F.col("arrival_time") < w["first"] + F.expr(f"INTERVAL {S.EARLY_FIRING_SECONDS} SECONDS")))
    fired = near.join(windows.hint("merge"), ["entity", "_block"]).select(
        "entity", F.explode(F.transform(counted, lambda w: w["end"])).alias("_end"), "_n")
    counts = (fired.groupBy("_end", "entity").agg(F.sum("_n").alias("count"))
                   .select(F.timestamp_millis("_end").alias("window_end"), "entity", "count"))
    return counts.select("window_end", "entity", "count", format_counts(counts).alias("line"))


def kafka_early_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding counts of the feed with early firing, and their lines."""
    return early_counts(stream_posts(spark, folder))


def broker_trends(spark: SparkSession, folder: str) -> DataFrame:
    """What the broker job publishes: tracked posts to one topic, and the early counts of that topic to another."""
    tracked = tracked_feed_posts(spark, folder)
    return tracked.select(F.lit("posts").alias("topic"), "value").unionByName(
        early_counts(tracked).select(F.lit("counts").alias("topic"), F.col("line").alias("value")))


#: Watermark delays, in seconds, between which the live job's operators choose.
WATERMARK_DELAYS = (0, 60, 600, 3600)


def trigger_tradeoff(spark: SparkSession, folder: str) -> DataFrame:
    """What each firing rule loses against complete counts, and how many top lists it changes.

    One pass over the feed counts each slot by the windows that each delay
    would drop; the slots are then spread over their windows with one count
    per rule.  The early counts are added to the same sums, as a join would
    gather one side, which grows with the feed, on the driver.
    """
    posts = watermarked_feed(spark, folder)
    occ = _occurrences(posts, ("event_time", "watermark"))
    lost = [dropped_windows("event_time", F.col("watermark") - F.expr(f"INTERVAL {d} SECONDS"), S.WINDOW_SIZE, S.WINDOW_SLIDE)
            for d in WATERMARK_DELAYS]
    slot = C.slot_end_ms(F.col("event_time"), S.WINDOW_SLIDE * 1000).alias("_slot")
    slots = occ.groupBy(slot, F.array(*lost).alias("_lost"), "entity").agg(F.count("*").alias("_n"))
    spread = slots.select(F.posexplode(_window_ends()).alias("_place", "_end"), "entity", "_lost", "_n")
    kept = [F.when(F.col("_lost")[i] <= F.col("_place"), F.col("_n")).otherwise(0) for i in range(len(WATERMARK_DELAYS))]
    by_rule = [f"_c{i}" for i in range(len(WATERMARK_DELAYS) + 2)]  # complete, each delay, early
    early = kafka_early_counts(spark, folder).select(F.unix_millis("window_end").alias("_end"), "entity", F.col("count").alias("early"))
    none = F.lit(0).cast("bigint")
    both = (spread.select("_end", "entity", *[c.cast("bigint").alias(n) for c, n in zip([F.col("_n"), *kept, none], by_rule)])
            .unionByName(early.select("_end", "entity", *[none.alias(n) for n in by_rule[:-1]], F.col("early").alias(by_rule[-1]))))
    counts = materialize(both.groupBy("_end", "entity").agg(*[F.sum(n).alias(n) for n in by_rule]).select(
        "_end", "entity", F.array(*by_rule).alias("counts")))
    rules = [("watermark", d) for d in WATERMARK_DELAYS] + [("early", S.EARLY_FIRING_SECONDS)]

    sums = counts.agg(*[F.coalesce(F.sum(F.col("counts")[i]), F.lit(0)).alias(f"sum{i}") for i in range(len(rules) + 1)],
                      *[F.count_if(F.col("counts")[i] == 0).alias(f"none{i}") for i in range(1, len(rules) + 1)])
    ranked = filter_entities(counts, terms(spark, folder, S.DENY_LIST)).select(
        "_end", "entity", F.posexplode("counts").alias("_rule", "count")).where("count > 0")
    tops = rank_top(ranked.withColumn("_list", F.struct("_end", "_rule")), S.TOP_K, "_list")
    names = tops.groupBy("_list").agg(F.sort_array(F.collect_list(F.struct("rank", "entity"))).alias("names"))
    windows = names.groupBy("_list._end").agg(F.map_from_entries(F.collect_list(F.struct("_list._rule", "names"))).alias("lists"))
    changed = windows.agg(*[F.count_if(~F.col("lists")[0].eqNullSafe(F.try_element_at("lists", F.lit(i)))).alias(f"changed{i}")
                            for i in range(1, len(rules) + 1)])
    rows = F.array(*[F.struct(
        F.lit(rule).alias("rule"), F.lit(delay).alias("delay_s"), F.col(f"sum{i}").alias("counted"),
        (F.col("sum0") - F.col(f"sum{i}")).alias("lost"), F.col(f"none{i}").alias("pairs_missing"),
        F.col(f"changed{i}").alias("tops_changed")) for i, (rule, delay) in enumerate(rules, 1)])
    return sums.withColumn("_k", F.lit(1)).join(changed.withColumn("_k", F.lit(1)), "_k").select(F.inline(rows))  # one row each


def stream_early_state_release(spark: SparkSession, folder: str) -> DataFrame:
    """State rows that the early-firing job opens, releases and holds, per 10 s micro-batch of arrival time.

    A window's count for an entity opens at its first arrival and is released
    when it fires, 60 s later.  ``held`` are the rows open at the end of the
    batch, ``marks`` the rows released so far.  Running sums are taken within
    each day and raised by the sums of the days before, so no task sorts all
    batches.
    """
    _, windows = _early_slots(stream_posts(spark, folder))
    firsts = windows.select(F.explode("_windows.first").alias("_f"))
    batch = F.floor(F.unix_seconds("_f") / S.MICRO_BATCH_SECONDS) * S.MICRO_BATCH_SECONDS
    opened = firsts.groupBy(batch.alias("_t")).agg(F.count(F.lit(1)).alias("_n"))
    later = F.array(F.struct(F.col("_t"), F.col("_n").alias("opened"), F.lit(0).cast("bigint").alias("released")),
                    F.struct((F.col("_t") + S.EARLY_FIRING_SECONDS).alias("_t"), F.lit(0).cast("bigint").alias("opened"),
                             F.col("_n").alias("released")))
    steps = (opened.select(F.inline(later)).groupBy("_t").agg(F.sum("opened").alias("opened"), F.sum("released").alias("released"))
                   .withColumn("_day", F.floor(F.col("_t") / 86_400)))
    days = steps.groupBy("_day").agg(F.sum("opened").alias("_o"), F.sum("released").alias("_r"))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)  # one row per day
    days = days.select("_day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("_o", "_r")])
    so_far = Window.partitionBy("_day").orderBy("_t")
    rows = steps.join(days, "_day").select(
        F.timestamp_seconds("_t").alias("batch_start"), "opened", "released",
        (F.sum("opened").over(so_far) + F.col("_o_before")).alias("_all"),
        (F.sum("released").over(so_far) + F.col("_r_before")).alias("marks"))
    return rows.select("batch_start", "opened", "released", (F.col("_all") - F.col("marks")).alias("held"), "marks")


def stream_archiver(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked feed posts not yet archived, one row per new id (first in arrival order)."""
    rows = tracked_feed_posts(spark, folder).select(
        *STREAM_ORDER, *archive_row(F.col("post"), F.col("event_time"), F.col("value")))
    return new_posts(rows, read_table(spark, folder, "post_archive"), STREAM_ORDER)


def missing_posts(spark: SparkSession, folder: str, archive: DataFrame) -> DataFrame:
    """Archive rows of posts that the feed or the message queue holds and ``archive`` lacks, one per id.

    The feed's first record of an id wins; ids that the feed lacks come from
    their first message.
    """
    feed = stream_posts(spark, folder).select(
        *STREAM_ORDER, *archive_row(F.col("post"), F.col("event_time"), F.col("value")))
    from_feed = new_posts(feed, archive, STREAM_ORDER)
    from_messages = new_posts(loader_rows(spark, folder), archive, MESSAGE_ORDER)
    return materialize(from_feed.unionByName(from_messages.join(from_feed.select("id"), "id", "left_anti")))


def _row_entities(rows: DataFrame) -> DataFrame:
    posts = rows.select(F.explode(post_if_valid(F.col("json"))).alias("post"))
    return extract_entities(posts.withColumn("event_time", millis_to_time(F.col("post.timestamp_ms"))), True,
                            keep=("event_time",))


def _block(time: Column) -> Column:
    """Number of the window-long block of time that holds ``time``."""
    return F.floor(F.unix_seconds(time) / S.WINDOW_SIZE)


def repaired_counts(archive: DataFrame, counts: DataFrame, added: DataFrame) -> DataFrame:
    """Recounts of the windows and entities that the posts in ``added`` touch, with the stored rows they replace.

    ``archive`` is the archive before the posts are added, ``counts`` the
    stored count table.  Only archive rows of the blocks of time around an
    added post are parsed, and of these only the entities of that post are
    counted.
    """
    keys = ["window_end", "entity"]
    new = materialize(_row_entities(added))
    gained = materialize(C.sliding_counts(new, S.WINDOW_SIZE, S.WINDOW_SLIDE).withColumnRenamed("count", "added"))
    block = _block(F.col("event_time"))
    near = materialize(new.select("entity", F.explode(F.sequence(block - 1, block + 1)).alias("_block")).distinct())
    lo, hi = near.agg(F.timestamp_seconds(F.min("_block") * S.WINDOW_SIZE - 1), F.timestamp_seconds((F.max("_block") + 1) * S.WINDOW_SIZE)).first()
    rows = created_between(archive, lo, hi).select("json", _block(F.col("created_at")).alias("_block"))
    around = _row_entities(rows.join(near.select("_block").distinct(), "_block", "left_semi"))
    touched = around.withColumn("_block", _block(F.col("event_time"))).join(near, ["entity", "_block"], "left_semi")
    before = C.sliding_counts(touched.select("event_time", "entity"), S.WINDOW_SIZE, S.WINDOW_SLIDE)
    stored = (counts.withColumnRenamed("timestamp", "window_end").join(gained.select(*keys), keys, "left_semi")
              .groupBy(*keys).agg(F.count(F.lit(1)).alias("deleted")))
    both = gained.join(before, keys, "left").join(stored, keys, "left")
    return both.select("entity", F.col("window_end").alias("timestamp"), "added",
                       (F.col("added") + F.coalesce("count", F.lit(0))).alias("frequency"),
                       F.coalesce("deleted", F.lit(0)).alias("deleted"))


def outage_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Counts to replace once the posts that the archive missed are added to it."""
    archive = read_table(spark, folder, "post_archive")
    return repaired_counts(archive, read_table(spark, folder, "entity_counts"), missing_posts(spark, folder, archive))


# Queue messages -----------------------------------------------------------------------------

def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Envelopes unwrapped to post text and the event time of the attribute."""
    return unwrap(read_table(spark, folder, "post_envelopes"))


def loader_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Message posts as archive rows (own post time), with the message order columns."""
    env = read_table(spark, folder, "post_envelopes").withColumn(
        "_message_num", F.col("message_id").try_cast("decimal(38,0)"))
    posts = message_posts(env)
    return posts.select(*MESSAGE_ORDER, *archive_row(F.col("post"), F.col("event_time"), F.col("payload")))


def archive_loader(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a message load inserts into the archive: one per post id not archived yet."""
    return new_posts(loader_rows(spark, folder), read_table(spark, folder, "post_archive"), MESSAGE_ORDER)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per hourly load: messages received, posts parsed, rows inserted, and whether all went in.

    The decoded posts (order columns, hour and id only) are stored once and
    feed both the parsed count and the insertion check.
    """
    env = read_table(spark, folder, "post_envelopes")
    hour = F.date_trunc("hour", F.col("publish_time")).alias("load_start")
    received = env.groupBy(hour).agg(F.count(F.lit(1)).alias("received"))
    posts = materialize(loader_rows(spark, folder).select(
        *MESSAGE_ORDER, F.date_trunc("hour", F.col("publish_time")).alias("_hour"), "id"))
    parsed = posts.groupBy(F.col("_hour").alias("load_start")).agg(F.count(F.lit(1)).alias("parsed"))
    first = posts.groupBy("id").agg(F.min_by("_hour", F.struct(*MESSAGE_ORDER)).alias("load_start"))
    lo, hi = posts.agg(F.min("id"), F.max("id")).first()
    archived = read_table(spark, folder, "post_archive").select("id")
    if lo is not None:
        archived = archived.where(F.col("id").between(lo, hi))
    seen = archived.join(first.select("id"), "id", "left_semi")
    inserted = first.join(seen, "id", "left_anti").groupBy("load_start").agg(F.count(F.lit(1)).alias("inserted"))
    out = received.join(parsed, "load_start", "left").join(inserted, "load_start", "left")
    return out.select("load_start", "received", F.coalesce("parsed", F.lit(0)).alias("parsed"),
                      F.coalesce("inserted", F.lit(0)).alias("inserted"),
                      (F.col("received") == F.coalesce("inserted", F.lit(0))).alias("ok"))


def live_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct messages whose payload is a post and whose attribute time is numeric.

    Columns: the publish order, ``event_time`` (the attribute's time),
    ``entities`` and ``watermark``, the greatest event time of the messages
    before it in publish order.
    """
    msgs = message_posts(unique_messages(spark, folder)).where(F.col("attr_time").isNotNull())
    narrow = msgs.select(*MESSAGE_ORDER, F.col("attr_time").alias("event_time"),
                         entity_array(F.col("post"), True).alias("entities"))
    return prior_max(narrow, "event_time", MESSAGE_ORDER)


def live_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding-window counts of the message stream under the publish-order watermark."""
    msgs = live_messages(spark, folder)
    occ = _occurrences(msgs, ("event_time", "watermark"))
    return late_windowed_counts(occ, S.WINDOW_SIZE, S.WINDOW_SLIDE)


def live_top10(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 per closed window of the message stream, deny list removed."""
    counts = filter_entities(live_window_counts(spark, folder), terms(spark, folder, S.DENY_LIST))
    return rank_top(counts, S.TOP_K)


def live_trends(spark: SparkSession, folder: str) -> DataFrame:
    """The three topics of the live job: window counts, top lists and final totals."""
    msgs = live_messages(spark, folder)
    occ = _occurrences(msgs, ("event_time", "watermark"))
    counts = late_windowed_counts(occ, S.WINDOW_SIZE, S.WINDOW_SLIDE)
    tops = rank_top(filter_entities(counts, terms(spark, folder, S.DENY_LIST)), S.TOP_K)
    marked = msgs.select("event_time", F.explode(F.array_append("entities", F.lit(POST_MARKER))).alias("entity"))
    totals = C.total_counts(marked)
    return (counts.select(F.lit("counts").alias("topic"), format_counts(counts).alias("line"))
                  .unionByName(format_top(tops).select(F.lit("tops").alias("topic"), "line"))
                  .unionByName(totals.select(F.lit("totals").alias("topic"),
                                             format_counts(totals, "as_of").alias("line"))))
