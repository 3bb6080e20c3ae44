"""Jobs over the post archive: entity extraction, counts, top lists, replay and repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.entities import (entity_array, extract_entities as explode_entities,
                                  extract_sourced_entities, with_post_marker)
from ..functions.formats import format_counts, format_top
from ..functions.messages import encode_payload, time_attributes
from ..functions.posts import millis_to_time, post_if_valid
from ..operators import counts as C
from ..operators.filters import filter_entities, filter_tracked
from ..operators.ranking import pushed_places, top_entities as rank_top
from ..sources import archive as A
from ..sources.store import upsert_counts
from ..session import materialize
from ..sources.tables import read_table
from . import settings as S
from .inputs import archive_posts, terms


def extract_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Mention and hashtag occurrences of each archived post (own entities only)."""
    return explode_entities(archive_posts(spark, folder), include_quoted=False)


def extract_entities_quoted(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences including a quoted post's entities, at the quoting post's time, with ``source``."""
    return extract_sourced_entities(archive_posts(spark, folder))


def archive_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The entity occurrences every archive count is based on (quoted posts included)."""
    return explode_entities(archive_posts(spark, folder), include_quoted=True)


def entity_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences per entity over the whole archive."""
    return C.count_entities(archive_entities(spark, folder))


def sliding_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-entity counts in 600 s windows sliding by 10 s, labelled by window end."""
    return C.sliding_counts(archive_entities(spark, folder), S.WINDOW_SIZE, S.WINDOW_SLIDE)


def tumbling_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per-entity counts in fixed 10 s windows."""
    return C.tumbling_counts(archive_entities(spark, folder), S.TUMBLING_SIZE)


def post_marker_union(spark: SparkSession, folder: str) -> DataFrame:
    """Entity occurrences plus one ``total_tweets`` row per post: the input of the totals."""
    return with_post_marker(archive_posts(spark, folder))


def total_counts(spark: SparkSession, folder: str) -> DataFrame:
    """All-time count per entity plus ``total_tweets``, each with its latest event time."""
    return C.total_counts(with_post_marker(archive_posts(spark, folder), keep=("event_time",)))


def format_total_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Totals rendered as ``as_of,entity,count`` lines."""
    totals = total_counts(spark, folder)
    return totals.select("entity", format_counts(totals, "as_of").alias("line"))


def deny_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Entity totals without the entities of the deny list."""
    return filter_entities(entity_totals(spark, folder), terms(spark, folder, S.DENY_LIST), keep=False)


def allow_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Entity totals of the entities on the allow list only."""
    return filter_entities(entity_totals(spark, folder), terms(spark, folder, S.ALLOW_LIST), keep=True)


def top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest counts of each sliding window, deny-listed entities removed first."""
    counts = filter_entities(sliding_counts(spark, folder), terms(spark, folder, S.DENY_LIST))
    return rank_top(counts, S.TOP_K)


def pushed_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Top 10 places owed to few accounts: at least ten entities of the window have more authors."""
    rows = read_table(spark, folder, "post_archive").select("json", F.lower("author_name").alias("author"))
    posts = rows.select("author", F.explode(post_if_valid(F.col("json"))).alias("post"))
    posts = posts.withColumn("event_time", millis_to_time(F.col("post.timestamp_ms")))
    occurrences = filter_entities(explode_entities(posts, keep=("event_time", "author")), terms(spark, folder, S.DENY_LIST))
    return pushed_places(occurrences, S.WINDOW_SIZE, S.WINDOW_SLIDE, S.TOP_K)


def format_top_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One ``END,e1,c1,...`` line per window's top list."""
    return format_top(top_entities(spark, folder))


def scan_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived posts of the replay range, raw ``json`` and ``event_time``."""
    return A.scan_archive(read_table(spark, folder, "post_archive"), S.REPLAY_START, S.REPLAY_STOP)


def range_entities(spark: SparkSession, folder: str, start, stop) -> DataFrame:
    """Entities of the archive rows with ``start < created_at < stop``; one parse per row."""
    rows = A.created_between(read_table(spark, folder, "post_archive"), start, stop).select("json")
    posts = rows.select(F.explode(post_if_valid(F.col("json"))).alias("post"))
    posts = posts.select("post", millis_to_time(F.col("post.timestamp_ms")).alias("event_time"))
    return posts.select("event_time", F.explode(entity_array(F.col("post"), True)).alias("entity"))


def recount(spark: SparkSession, folder: str, start, stop) -> DataFrame:
    """Sliding counts of an archive range; windows at its edges are partial and kept."""
    return C.sliding_counts(range_entities(spark, folder, start, stop), S.WINDOW_SIZE, S.WINDOW_SLIDE)


def counts_from_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Recount of the recovery range keeping windows that end at or after the cut-off."""
    return C.windows_from(recount(spark, folder, S.RECOVERY_START, S.RECOVERY_STOP), S.RECOVERY_CUTOFF)


def archive_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay lines of the 8-hour range: ``counts`` lines and one ``top`` line per window.

    The range's occurrences (event time and entity) are stored once, so both
    outputs count from them without parsing the archive twice.
    """
    occ = materialize(range_entities(spark, folder, S.REPLAY_START, S.REPLAY_STOP))
    counts = C.sliding_counts(occ, S.WINDOW_SIZE, S.WINDOW_SLIDE)
    count_lines = counts.select(F.lit("counts").alias("file"), format_counts(counts).alias("line"))
    tops = rank_top(filter_entities(counts, terms(spark, folder, S.DENY_LIST)), S.TOP_K)
    top_lines = format_top(tops).select(F.lit("top").alias("file"), "line")
    return count_lines.unionByName(top_lines)


def recovered_table(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The recount of the recovery range and the count table after it replaced the stored rows."""
    fresh = counts_from_cutoff(spark, folder).select(
        "entity", F.col("window_end").alias("timestamp"), F.col("count").alias("frequency"))
    stored = read_table(spark, folder, "entity_counts")
    return fresh, upsert_counts(stored, fresh)


def archive_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """The whole count table after the recovery recount replaced its matching rows."""
    return recovered_table(spark, folder)[1]


def recount_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored window counts that disagree with a recount, over windows wholly in the replay range."""
    fresh = C.complete_windows(recount(spark, folder, S.REPLAY_START, S.REPLAY_STOP),
                               S.REPLAY_START, S.REPLAY_STOP, S.WINDOW_SIZE)
    stored = C.complete_windows(
        read_table(spark, folder, "entity_counts").withColumnRenamed("timestamp", "window_end"),
        S.REPLAY_START, S.REPLAY_STOP, S.WINDOW_SIZE)
    stored = stored.groupBy("entity", "window_end").agg(
        F.count(F.lit(1)).cast("int").alias("stored_rows"), F.max("frequency").alias("stored_max"))
    both = fresh.join(stored, ["entity", "window_end"], "full_outer")
    both = both.select("entity", "window_end", F.coalesce("count", F.lit(0)).cast("bigint").alias("recount"),
                       F.coalesce("stored_rows", F.lit(0)).cast("int").alias("stored_rows"), "stored_max")
    return both.where((F.col("stored_rows") != 1) | ~F.col("stored_max").eqNullSafe(F.col("recount")))


def tracked_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows whose post carries a tracked hashtag or mention (quoted post included)."""
    archive = read_table(spark, folder, "post_archive").select("id", "created_at", "author_name", "json")
    posts = archive.select("id", "created_at", "author_name", F.explode(post_if_valid(F.col("json"))).alias("post"))
    posts = posts.withColumn("_ents", entity_array(F.col("post"), True))
    kept = filter_tracked(posts, "_ents", terms(spark, folder, S.TRACK_LIST))
    return kept.select("id", "created_at", "author_name")


def encode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows wrapped as queue messages for replay into the live job."""
    archive = read_table(spark, folder, "post_archive")
    return archive.select("id", encode_payload(F.col("json")).alias("data"),
                          time_attributes(F.col("created_at")).alias("attributes"))


def create_archive(spark: SparkSession, folder: str, table: str = "post_archive", force: bool = False) -> DataFrame:
    """Bind the stored archive of ``folder`` as ``table``, then create the table only if absent.

    The stored archive exists, so the create step leaves it alone and the
    result is every archived row.
    """
    read_table(spark, folder, "post_archive").createOrReplaceTempView(table)
    return A.create_archive(spark, table, force)


def dedupe_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive with one row per post id."""
    return A.dedupe_archive(read_table(spark, folder, "post_archive"))


def hourly_top_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How each hour's top 10 differs from the previous hour's: entities entering, staying and leaving.

    Hourly counts of archive entities (quoted posts included, deny list
    removed) are ranked per hour.  For every hour with a top list, each
    entity in it or in the previous hour's list gets one row: ``rank`` (null
    when it left), ``prev_rank`` (null when it entered) and ``change``.  The
    comparison is an equi-join of the ranked rows with themselves shifted by
    an hour, so no entity's history is gathered into one task.
    """
    occ = filter_entities(archive_entities(spark, folder), terms(spark, folder, S.DENY_LIST))
    hourly = occ.groupBy(F.date_trunc("hour", F.col("event_time")).alias("hour_start"), "entity") \
                .agg(F.count(F.lit(1)).alias("count"))
    tops = materialize(rank_top(hourly, S.TOP_K, group="hour_start"))  # at most k rows per hour, used three times
    current = tops.select("hour_start", "entity", "rank")
    previous = tops.select((F.col("hour_start") + F.expr("INTERVAL 1 HOUR")).alias("hour_start"), "entity",
                           F.col("rank").alias("prev_rank"))
    hours = tops.select("hour_start").distinct()
    both = current.join(previous, ["hour_start", "entity"], "full_outer").join(hours, "hour_start", "left_semi")
    change = (F.when(F.col("prev_rank").isNull(), F.lit("entered"))
               .when(F.col("rank").isNull(), F.lit("exited")).otherwise(F.lit("stayed")))
    return both.select("hour_start", "entity", "rank", "prev_rank", change.alias("change"))


def rising_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten entities per sliding window whose count rose most over the previous 600 s.

    For each window end ``e`` and entity, ``rise = count(e) - count(e - 600 s)``
    (a missing earlier window counts 0).  Deny-listed entities are removed;
    only rises above zero rank, ties by entity.  Both counts come from one
    aggregate: each 10 s slot count adds to the 60 windows ending in the next
    600 s (``count``) and to the 60 after those (``previous``), so there is no
    self-join and no second pass over the archive.
    """
    occ = filter_entities(archive_entities(spark, folder), terms(spark, folder, S.DENY_LIST))
    slide_ms, n = S.WINDOW_SLIDE * 1000, S.WINDOW_SIZE // S.WINDOW_SLIDE
    slots = (occ.where(F.col("event_time").isNotNull())
                .groupBy(C.slot_end_ms(F.col("event_time"), slide_ms).alias("_slot"), "entity")
                .agg(F.count(F.lit(1)).alias("_n")))
    offsets = F.sequence(F.lit(0), F.lit(2 * n - 1))
    spread = slots.select("_slot", "entity", "_n", F.explode(offsets).alias("_k"))
    sums = (spread.groupBy((F.col("_slot") + F.col("_k") * slide_ms).alias("_end"), "entity")
                  .agg(F.sum(F.when(F.col("_k") < n, F.col("_n")).otherwise(0)).alias("count"),
                       F.sum(F.when(F.col("_k") >= n, F.col("_n")).otherwise(0)).alias("previous")))
    rise = sums.select(F.timestamp_millis("_end").alias("window_end"), "entity", "count", "previous",
                       (F.col("count") - F.col("previous")).alias("rise"))
    order = Window.partitionBy("window_end").orderBy(F.col("rise").desc(), F.col("entity").asc())
    ranked = rise.where(F.col("rise") > 0).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= S.TOP_K).select("window_end", "rank", "entity", "count", "previous", "rise")


def related_entities(spark: SparkSession, folder: str) -> DataFrame:
    """For every hashtag and mention, the ten others that most share its posts.

    ``shared`` is the number of posts that hold both, ``overlap`` its share of
    the posts that hold at least one.  Copies of a post count once.  Pairs are
    formed inside each post, from its few distinct entities, and summed
    map-side; a tag found in most posts ranks its partners after each task
    has cut them to the best ten.
    """
    posts = archive_posts(spark, folder).select("id", F.array_distinct(entity_array(F.col("post"), True)).alias("_ents"))
    posts = materialize(posts.dropDuplicates(["id"]))  # parsed once for the posts per entity and the pairs
    sizes = posts.select(F.explode("_ents").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("posts"))
    pairs = (posts.select(F.explode("_ents").alias("entity"), "_ents")
                  .select("entity", F.explode("_ents").alias("related")).where("entity <> related"))
    shared = pairs.groupBy("entity", "related").agg(F.count(F.lit(1)).alias("shared"))
    both = (shared.join(sizes, "entity")
                  .join(sizes.select(F.col("entity").alias("related"), F.col("posts").alias("_related_posts")), "related"))
    overlap = F.col("shared") / (F.col("posts") + F.col("_related_posts") - F.col("shared"))
    order = Window.partitionBy("entity").orderBy(F.desc("overlap"), F.desc("shared"), "related")
    ranked = both.withColumn("overlap", overlap).withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.where(F.col("rank") <= 10).select("entity", "rank", "related", "shared", "overlap")
