"""The writing jobs, on the smallest tables, written to fresh folders."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_dir
from trendspark.plans import archive_jobs, feed_jobs, line_jobs, runs, text_jobs
from trendspark.sources.archive import append_archive, compact_archive, create_archive
from trendspark.sources.store import compact_counts, create_count_table


def test_replay_writes_one_file_each(spark, tmp_path):
    folder = data_dir("sf0.001")
    runs.replay_archive(spark, folder, str(tmp_path / "replay"))
    for part in ("counts", "top"):
        files = [f for f in os.listdir(tmp_path / "replay" / part) if f.startswith("part-")]
        assert len(files) == 1
    lines = {("counts" if "counts" in r[0] else "top", r[1])
             for r in spark.read.text(str(tmp_path / "replay" / "*")).select(F.input_file_name(), "value").collect()}
    want = {(r["file"], r["line"]) for r in archive_jobs.archive_replay(spark, folder).collect()}
    assert {l for _, l in lines} == {l for _, l in want}


def test_recovery_replaces_matching_rows_and_is_idempotent(spark, tmp_path):
    folder = data_dir("sf0.001")
    table = "recovery_counts"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_count_table(spark, table)
    stored = spark.read.parquet(f"{folder}/entity_counts.parquet")
    stored.withColumn("day", F.to_date("timestamp")).select("count_key", "entity", "timestamp", "frequency", "day") \
          .write.insertInto(table)
    first = runs.recover_counts(spark, folder, table, str(tmp_path / "lines1"), str(tmp_path / "stage1"))
    after = sorted((r["entity"], r["timestamp"], r["frequency"]) for r in spark.table(table).collect())
    want = sorted(tuple(r) for r in archive_jobs.archive_recovery(spark, folder).collect())
    assert after == want
    assert first.inserted == spark.read.text(str(tmp_path / "lines1")).count()
    runs.recover_counts(spark, folder, table, str(tmp_path / "lines2"), str(tmp_path / "stage2"))
    again = sorted((r["entity"], r["timestamp"], r["frequency"]) for r in spark.table(table).collect())
    assert again == after
    keys = spark.table(table).select("count_key")
    assert keys.distinct().count() == keys.count()
    spark.sql(f"DROP TABLE {table}")


def test_count_lines_replace_loader(spark, tmp_path):
    folder = data_dir("odd")
    table = "loader_counts"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_count_table(spark, table)
    spark.read.parquet(f"{folder}/entity_counts.parquet").withColumn("day", F.to_date("timestamp")) \
         .select("count_key", "entity", "timestamp", "frequency", "day").write.insertInto(table)
    report = runs.load_count_lines(spark, folder, table, str(tmp_path / "stage"))
    assert report.received == spark.read.parquet(f"{folder}/published_lines.parquet").where("topic = 'counts'").count()
    got = sorted((r["entity"], r["timestamp"], r["frequency"]) for r in spark.table(table).collect())
    assert got == sorted(tuple(r) for r in line_jobs.count_loader_replace(spark, folder).collect())
    spark.sql(f"DROP TABLE {table}")


def test_message_loader_creates_appends_and_reports(spark):
    folder = data_dir("odd")
    table = "loader_archive"
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.read.parquet(f"{folder}/post_archive.parquet").write.saveAsTable(table)
    before = spark.table(table).count()
    report = runs.load_messages(spark, folder, table)
    want = feed_jobs.archive_loader(spark, folder).count()
    assert report.inserted == want and spark.table(table).count() == before + want
    assert report.received == spark.read.parquet(f"{folder}/post_envelopes.parquet").count()
    assert runs.load_messages(spark, folder, table).inserted == 0  # a second load inserts nothing
    spark.sql(f"DROP TABLE {table}")


def test_tables_are_compacted_in_place(spark, tmp_path):
    folder = data_dir("odd")
    posts, counts = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("post_archive", "entity_counts"))
    create_archive(spark, "compacted_posts")
    append_archive(posts, "compacted_posts")
    assert compact_archive(spark, "compacted_posts", str(tmp_path / "posts")) == posts.count() - posts.select("id").distinct().count() > 0
    want = archive_jobs.dedupe_archive(spark, folder)
    assert spark.table("compacted_posts").select(want.columns).exceptAll(want).isEmpty()
    assert spark.table("compacted_posts").count() == want.count()
    assert compact_archive(spark, "compacted_posts", str(tmp_path / "unused")) == 0

    create_count_table(spark, "compacted_counts")
    counts.select("count_key", "entity", "timestamp", "frequency", F.to_date("timestamp")).write.insertInto("compacted_counts")
    want = line_jobs.dedupe_count_table(spark, folder).select("entity", "timestamp", "frequency")
    assert compact_counts(spark, "compacted_counts", str(tmp_path / "counts")) == counts.count() - want.count() > 0
    left = spark.table("compacted_counts").select(want.columns)
    assert left.count() == want.count() and left.exceptAll(want).isEmpty()
    assert compact_counts(spark, "compacted_counts", str(tmp_path / "unused")) == 0


def test_word_count_from_text_files(spark, tmp_path):
    src = tmp_path / "text"
    src.mkdir()
    (src / "a.txt").write_text("best song\n\nsong best song\nfilm\n")
    blanks = runs.word_count(spark, str(src), str(tmp_path / "out"))
    assert blanks == 1
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "out")).collect()) == \
        ["best: 2", "film: 1", "song: 3"]
    assert text_jobs.word_count_job(spark, data_dir("sf0.001")).count() > 0


def test_outage_repair_adds_posts_and_replaces_counts_once(spark, tmp_path):
    folder = data_dir("sf0.001")
    tables = ["repaired_archive", "repaired_counts"]
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
    create_archive(spark, tables[0])
    append_archive(spark.read.parquet(f"{folder}/post_archive.parquet"), tables[0])
    create_count_table(spark, tables[1])
    spark.read.parquet(f"{folder}/entity_counts.parquet").withColumn("day", F.to_date("timestamp")) \
         .select("count_key", "entity", "timestamp", "frequency", "day").write.insertInto(tables[1])
    want = feed_jobs.outage_repair(spark, folder).collect()
    first = runs.repair_outages(spark, folder, *tables, str(tmp_path / "stage1"))
    assert first.received > 0 and first.inserted == len(want) and first.deleted == sum(r.deleted for r in want)
    again = runs.repair_outages(spark, folder, *tables, str(tmp_path / "stage2"))
    assert (again.received, again.deleted, again.inserted) == (0, 0, 0)
    for table in tables:
        spark.sql(f"DROP TABLE {table}")
