"""Text line formats of the result topics, and JSON documents.

Lines are positional and comma-joined; nothing is quoted or escaped, so they
are built with ``concat_ws`` and read back with ``split`` rather than a CSV
reader.  Times print as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC (the session zone
must be UTC, see :func:`trendspark.session.prepare`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LINE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
SECOND_TIME = "yyyy-MM-dd'T'HH:mm:ss"
# An integer field: optional white space, optional sign, decimal digits, optional white space.
INTEGER_FIELD = r"^\s*[+-]?[0-9]+\s*$"


def line_time(t: Column) -> Column:
    """A timestamp as ``2025-03-02T23:10:40.000Z``."""
    return F.date_format(t, LINE_TIME)


def document_time(t: Column) -> Column:
    """A timestamp as ``2025-03-02T23:10:40.000Z`` with the milliseconds always zero."""
    return F.date_format(t, "yyyy-MM-dd'T'HH:mm:ss'.000Z'")


def integer_field(text: Column) -> Column:
    """The value of an integer field, null when the field is not an integer."""
    return F.when(text.rlike(INTEGER_FIELD), F.regexp_replace(text, r"^\s+|\s+$", "")
                  .try_cast("bigint"))


def format_counts(counts: DataFrame, time_column: str | None = "window_end", entity: str = "entity",
                  count: str = "count") -> Column:
    """``time,entity,count`` (or ``entity,count`` when ``time_column`` is None)."""
    parts = [F.col(entity), F.col(count).cast("string")]
    if time_column is not None:
        parts.insert(0, line_time(F.col(time_column)))
    return F.concat_ws(",", *parts)


def format_word_count(word: Column, count: Column) -> Column:
    """``word: count``."""
    return F.concat(word, F.lit(": "), count.cast("string"))


def format_top(top_rows: DataFrame, group: str = "window_end") -> DataFrame:
    """One ``END,e1,c1,e2,c2,...`` line per window from long-form ranked rows.

    The per-window list is bounded by the top-k size, so collecting it is safe.
    """
    packed = top_rows.groupBy(group).agg(
        F.sort_array(F.collect_list(F.struct("rank", "entity", "count"))).alias("_top"))
    pairs = F.array_join(F.transform(F.col("_top"), lambda p: F.concat(
        F.lit(","), p["entity"], F.lit(","), p["count"].cast("string"))), "")
    return packed.select(group, F.concat(line_time(F.col(group)), pairs).alias("line"))


def cut_time(field: Column) -> Column:
    """The first field without its last five characters (``.000Z``), read to the second in UTC."""
    return F.when(F.length(field) >= 5,
                  F.try_to_timestamp(F.substring(field, F.lit(1), F.length(field) - 5), F.lit(SECOND_TIME)))


def parse_count_fields(line: Column) -> Column:
    """A struct of ``entity``, ``timestamp``, ``frequency`` and ``reason`` for one count line.

    Exactly three fields are needed; a bad time skips the line; a count that
    is not an integer reads as 0.  ``reason`` is null for a kept line.
    """
    f = F.split(line, ",", -1)
    ts = cut_time(F.get(f, 0))
    reason = (F.when(line.isNull(), F.lit("null line"))
               .when(F.size(f) != 3, F.lit("field count"))
               .when(ts.isNull(), F.lit("bad time")))
    return F.struct(F.get(f, 1).alias("entity"), ts.alias("timestamp"),
                    F.coalesce(integer_field(F.get(f, 2)), F.lit(0).cast("bigint")).alias("frequency"),
                    reason.alias("reason"))


def parse_count_lines(lines: DataFrame, keep: tuple[str, ...] = ("message_id",), line: str = "line",
                      rejects: bool = False) -> DataFrame:
    """Count lines to ``entity, timestamp, frequency`` rows (or, with ``rejects``, the skipped lines)."""
    parsed = lines.select(*keep, F.col(line), parse_count_fields(F.col(line)).alias("_p"))
    if rejects:
        return parsed.where(F.col("_p.reason").isNotNull()).select(*keep, line, F.col("_p.reason").alias("reason"))
    return parsed.where(F.col("_p.reason").isNull()).select(*keep, "_p.entity", "_p.timestamp", "_p.frequency")


def parse_top_fields(line: Column) -> Column:
    """A struct of ``window_end`` and ``top`` for one top line, or null when the line is rejected.

    The fields after the time pair up as entity, count; a trailing unpaired
    entity is dropped.  Any count that is not an integer, or a bad time,
    rejects the line.
    """
    f = F.split(line, ",", -1)
    rest = F.slice(f, 2, F.greatest(F.size(f) - 1, F.lit(0)))
    heads = F.filter(rest, lambda x, i: (i % 2 == 0) & (i + 1 < F.size(rest)))
    pairs = F.transform(heads, lambda e, j: F.struct(e.alias("entity"), F.get(rest, 2 * j + 1).alias("count")))
    ok_counts = F.forall(pairs, lambda p: p["count"].rlike(INTEGER_FIELD))
    top = F.transform(pairs, lambda p: F.struct(p["entity"].alias("entity"),
                                               integer_field(p["count"]).alias("count")))
    ts = cut_time(F.get(f, 0))
    return F.when(line.isNotNull() & ts.isNotNull() & ok_counts,
                  F.struct(ts.alias("window_end"), top.alias("top")))


def parse_top_lines(lines: DataFrame, keep: tuple[str, ...] = ("message_id",), line: str = "line") -> DataFrame:
    """Top lines to ``window_end`` and ``top`` (ordered entity, count pairs); rejected lines dropped."""
    parsed = lines.select(*keep, parse_top_fields(F.col(line)).alias("_p"))
    return parsed.where(F.col("_p").isNotNull()).select(*keep, "_p.window_end", "_p.top")


def series_points(time: Column, count: Column) -> Column:
    """A ``{"time", "count"}`` point struct for JSON series documents."""
    return F.struct(document_time(time).alias("time"), count.alias("count"))
