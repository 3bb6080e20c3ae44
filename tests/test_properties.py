"""Laws that hold between jobs, checked on the stored tables."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendspark.functions.formats import parse_count_lines
from trendspark.operators import counts as C
from trendspark.plans import archive_jobs, line_jobs, settings as S


def test_sliding_counts_sum_to_sixty_times_occurrences(spark):
    folder = data_dir("odd")
    occurrences = archive_jobs.archive_entities(spark, folder).count()
    total = archive_jobs.sliding_counts(spark, folder).agg(F.sum("count")).first()[0]
    assert total == occurrences * (S.WINDOW_SIZE // S.WINDOW_SLIDE)


def test_tumbling_counts_sum_to_occurrences(spark):
    folder = data_dir("odd")
    assert archive_jobs.tumbling_counts(spark, folder).agg(F.sum("count")).first()[0] == \
        archive_jobs.archive_entities(spark, folder).count()


def test_range_recount_equals_full_recount_on_complete_windows(spark):
    folder = data_dir("sf0.01")
    part = C.complete_windows(archive_jobs.recount(spark, folder, S.REPLAY_START, S.REPLAY_STOP),
                              S.REPLAY_START, S.REPLAY_STOP, S.WINDOW_SIZE)
    full = C.complete_windows(archive_jobs.sliding_counts(spark, folder), S.REPLAY_START, S.REPLAY_STOP,
                              S.WINDOW_SIZE)
    assert part.count() > 0
    assert part.exceptAll(full).count() == 0 and full.exceptAll(part).count() == 0


def test_parsing_inverts_formatting(spark):
    folder = data_dir("odd")
    lines = line_jobs.format_count_lines(spark, folder).withColumnRenamed("count_key", "message_id")
    back = parse_count_lines(lines).withColumnRenamed("message_id", "count_key")
    stored = spark.read.parquet(f"{folder}/entity_counts.parquet").where(~F.col("entity").contains(","))
    assert stored.select("count_key", "entity", "timestamp", "frequency") \
                 .exceptAll(back.select("count_key", "entity", "timestamp", "frequency")).count() == 0


def test_replacing_twice_changes_nothing(spark):
    folder = data_dir("odd")
    once = line_jobs.count_loader_replace(spark, folder)
    from trendspark.sources.store import latest_per_key, upsert_counts
    updates = latest_per_key(line_jobs.parse_count_lines(spark, folder), "message_id")
    twice = upsert_counts(once, updates)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_top_lists_are_a_prefix_of_the_ranked_counts(spark):
    folder = data_dir("sf0.001")
    tops = archive_jobs.top_entities(spark, folder)
    per_window = tops.groupBy("window_end").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert per_window.where((F.col("m") != F.col("n")) | (F.col("m") > 10)).count() == 0


def test_parsed_posts_and_rejects_cover_every_record_once(spark):
    from trendspark.plans import feed_jobs
    folder = data_dir("odd")
    key = ["stream_partition", "stream_offset"]
    posts = feed_jobs.parse_posts(spark, folder).select(*key)
    rejects = feed_jobs.post_parse_rejects(spark, folder).select(*key)
    records = spark.read.parquet(f"{folder}/post_stream.parquet").select(*key)
    assert posts.join(rejects, key).count() == 0
    both = posts.unionByName(rejects)
    assert both.exceptAll(records).count() == 0 and records.exceptAll(both).count() == 0
    reasons = {r[0] for r in feed_jobs.post_parse_rejects(spark, folder).select("reason").collect()}
    assert None not in reasons


def test_appended_count_rows_get_fresh_unique_keys(spark):
    folder = data_dir("odd")
    appended = line_jobs.count_loader_append(spark, folder)
    stored = spark.read.parquet(f"{folder}/entity_counts.parquet")
    keys = [r[0] for r in appended.select("count_key").collect()]
    assert len(keys) == len(set(keys)) == line_jobs.parse_count_lines(spark, folder).count()
    assert min(keys) > stored.agg(F.max("count_key")).first()[0]
    parsed = line_jobs.parse_count_lines(spark, folder).select("entity", "timestamp", "frequency")
    assert appended.select("entity", "timestamp", "frequency").exceptAll(parsed).count() == 0


def test_recovery_can_keep_complete_windows_only(spark, tmp_path):
    from trendspark.plans import runs
    from trendspark.sources.store import create_count_table
    folder = data_dir("sf0.001")
    table = "recovery_complete"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_count_table(spark, table)
    report = runs.recover_counts(spark, folder, table, str(tmp_path / "lines"), str(tmp_path / "stage"),
                                 complete_only=True)
    ends = [r[0] for r in spark.table(table).select("timestamp").collect()]
    assert report.inserted == len(ends)
    import datetime as dt
    assert all(dt.datetime(2025, 3, 3, 0, 10) <= e <= dt.datetime(2025, 3, 3, 1, 0) for e in ends)
    spark.sql(f"DROP TABLE {table}")
