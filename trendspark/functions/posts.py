"""Reading post documents.

A record is a post when its text parses as a JSON object with an integer
``id`` and an integer ``timestamp_ms`` (quoted or bare).  Everything else --
delete and rate notices, truncated JSON, empty text, ``null``, arrays, plain
text, non-numeric times -- is not a post.  Parsing is one ``from_json`` with a
declared schema, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ..schemas import POST_SCHEMA

INTEGER_TEXT = r"^-?[0-9]+$"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}
# Epoch milliseconds of the years 1 to 9999; other numbers (such as nanoseconds) are not times.
FIRST_MILLIS, LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999


def parse_post(text: Column) -> Column:
    """The post struct of a JSON text column (null fields where the text does not say)."""
    return F.from_json(text, POST_SCHEMA, _JSON_OPTIONS)


def millis_to_time(text: Column) -> Column:
    """Epoch milliseconds held as decimal text, as a timestamp; null unless an integer in the years 1 to 9999."""
    millis = F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))
    return F.timestamp_millis(F.when(millis.between(FIRST_MILLIS, LAST_MILLIS), millis))


def is_post(post: Column) -> Column:
    """True for a parsed struct that has an integer id and an integer event time."""
    return (post.isNotNull() & post["id"].isNotNull()
            & millis_to_time(post["timestamp_ms"]).isNotNull())


def post_if_valid(text: Column) -> Column:
    """A zero- or one-element array holding the parsed post when ``text`` is a post; explode it to keep only posts.

    The JSON reader ignores what follows the first value of a text.  So the
    text is read in brackets, once, as a list that must have one element.  Only
    a text in which a closing brace and bracket precede another brace could
    close the bracket itself; those are also read as the one field of an
    object.  The tests run inside a higher-order function on the parsed value,
    so the optimizer cannot copy the parse into predicates.
    """
    listed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(POST_SCHEMA), _JSON_OPTIONS)
    field = F.size(F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit("}")))) == 1
    alone = text.rlike(r"\}\s*$") & F.when(text.rlike(r"\}\s*\]\s*\{"), field).otherwise(True)
    posts = F.filter(F.array(listed), lambda x: (F.size(x) == 1) & F.coalesce(is_post(x[0]), F.lit(False)) & alone)
    return F.transform(posts, lambda x: x[0])


def with_post(raw: DataFrame, column: str = "value", alias: str = "post") -> DataFrame:
    """Add the parsed post struct and its ``event_time`` next to the raw columns."""
    return (raw.withColumn(alias, parse_post(F.col(column)))
               .withColumn("event_time", millis_to_time(F.col(f"{alias}.timestamp_ms"))))


def parse_posts(raw: DataFrame, column: str = "value", on_error: str = "drop") -> DataFrame:
    """Posts of a raw text column.

    Adds ``post`` (the parsed struct), ``id`` (exact 64-bit), ``event_time``
    and ``screen_name``.  ``on_error`` is ``drop`` (skip records that are not
    posts), ``keep`` (keep them, flagged by ``is_post``) or ``fail``.
    """
    if on_error == "drop":
        posts = raw.select("*", F.explode(post_if_valid(F.col(column))).alias("post"))
        return (posts.withColumn("event_time", millis_to_time(F.col("post.timestamp_ms")))
                     .withColumn("id", F.col("post.id"))
                     .withColumn("screen_name", F.col("post.user.screen_name")))
    parsed = with_post(raw, column)
    ok = F.size(post_if_valid(F.col(column))) > 0
    parsed = (parsed.withColumn("id", F.col("post.id"))
                    .withColumn("screen_name", F.col("post.user.screen_name")))
    if on_error == "keep":
        return parsed.withColumn("is_post", F.coalesce(ok, F.lit(False)))
    if on_error == "fail":
        return parsed.withColumn(
            "id", F.when(ok, F.col("id")).otherwise(F.raise_error(F.concat(F.lit("not a post: "), F.col(column)))))
    raise ValueError(f"on_error must be drop, keep or fail, not {on_error!r}")


def reject_reason(value: Column, post: Column) -> Column:
    """A short label saying why a record that is not a post is none."""
    return (F.when(value.isNull(), F.lit("null record"))
             .when(F.trim(value) == "", F.lit("empty text"))
             .when(post.isNull(), F.lit("not json"))
             .when(post["_corrupt_record"].isNotNull(), F.lit("malformed or not an object"))
             .when(post["id"].isNull(), F.lit("no integer id (notice or other object)"))
             .when(post["timestamp_ms"].isNull(), F.lit("no timestamp_ms"))
             .when(millis_to_time(post["timestamp_ms"]).isNull(), F.lit("timestamp_ms not an integer"))
             .otherwise("text after the object"))


def post_rejects(raw: DataFrame, column: str = "value") -> DataFrame:
    """Records that :func:`parse_posts` skips, each with a ``reason`` label."""
    rejects = raw.where(F.coalesce(F.size(post_if_valid(F.col(column))), F.lit(0)) <= 0)
    return rejects.withColumn("reason", reject_reason(F.col(column), parse_post(F.col(column))))


def is_reply(post: Column) -> Column:
    """Reply id present and neither null nor 0."""
    rid = post["in_reply_to_status_id"]
    return F.coalesce(rid.isNotNull() & ~F.trim(rid).isin("0", ""), F.lit(False))


def is_retweet(post: Column) -> Column:
    """``retweeted_status`` present, not null and not an empty object."""
    return F.coalesce(F.size(post["retweeted_status"]) > 0, F.lit(False))


def is_repost(post: Column) -> Column:
    """``retweeted_status`` present and not null (an empty object counts)."""
    return post["retweeted_status"].isNotNull()


def archive_row(post: Column, event_time: Column, raw: Column) -> list[Column]:
    """The seven archive columns of a parsed post."""
    return [
        post["id"].alias("id"),
        event_time.alias("created_at"),
        F.coalesce(post["user"]["screen_name"], F.lit("")).alias("author_name"),
        is_reply(post).alias("is_reply"),
        is_retweet(post).alias("is_retweet"),
        post["text"].alias("text"),
        raw.alias("json"),
    ]


def to_archive_rows(raw: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flatten each post record into the seven-column archive row (non-posts skipped)."""
    posts = parse_posts(raw, column)
    return posts.select(*[F.col(c) for c in keep], *archive_row(F.col("post"), F.col("event_time"), F.col(column)))
