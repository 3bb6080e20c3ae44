"""Queue message envelopes: base64 ``data`` plus string ``attributes``.

The event time travels as the ``timestamp_ms`` attribute (epoch milliseconds
as decimal text), not inside the payload.  Payloads are written in the
URL-safe alphabet with padding and no line breaks; readers accept either
alphabet, optional padding and MIME-style line breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .posts import millis_to_time

TIME_ATTRIBUTE = "timestamp_ms"


def encode_payload(text: Column, url_safe: bool = True) -> Column:
    """UTF-8 bytes of ``text`` as base64 with padding and no line breaks."""
    b64 = F.regexp_replace(F.base64(F.encode(text, "UTF-8")), r"[\r\n]", "")
    return F.translate(b64, "+/", "-_") if url_safe else b64


def time_attributes(event_time: Column) -> Column:
    """A ``{timestamp_ms: epoch millis}`` attribute map."""
    return F.create_map(F.lit(TIME_ATTRIBUTE), F.unix_millis(event_time).cast("string"))


def encode_messages(df: DataFrame, payload: str, event_time: str, keep: tuple[str, ...] = ("id",),
                    url_safe: bool = True) -> DataFrame:
    """Wrap ``payload`` as a message: ``data`` (base64) and ``attributes`` with the event time."""
    return df.select(*keep, encode_payload(F.col(payload), url_safe).alias("data"),
                     time_attributes(F.col(event_time)).alias("attributes"))


def decode_payload(data: Column) -> Column:
    """The UTF-8 text of base64 ``data`` in either alphabet; null when it is not valid.

    Line breaks are removed first.  Invalid are: other characters, more than
    two padding characters, an impossible length (one character past a
    multiple of four) and bytes that are not UTF-8.  Each intermediate value
    is bound once in a higher-order function, so the payload is decoded once
    per row however many tests read it.
    """
    def from_flat(flat: Column) -> Column:
        body = F.regexp_replace(flat, "=+$", "")
        valid = flat.rlike(r"^[A-Za-z0-9+/_-]*={0,2}$") & (F.length(body) % 4 != 1)
        padded = F.rpad(F.translate(body, "-_", "+/"), ((F.length(body) + 3) / 4).cast("int") * 4, "=")
        raw = F.when(valid, F.try_to_binary(padded, F.lit("base64")))
        return F.transform(F.array(raw.cast("string")),
                           lambda text: F.when(F.is_valid_utf8(text), text))

    return F.get(F.transform(F.array(F.regexp_replace(data, r"[\r\n]", "")), from_flat), 0)[0]


def attribute_time(attributes: Column, key: str = TIME_ATTRIBUTE) -> Column:
    """The event time carried by an attribute map; null when missing or not an integer."""
    return millis_to_time(F.trim(attributes.getItem(key)))


def decode_messages(messages: DataFrame) -> DataFrame:
    """Unwrapped messages: ``message_id``, ``publish_time``, ``payload`` and ``event_time``."""
    return messages.select("message_id", "publish_time",
                           decode_payload(F.col("data")).alias("payload"),
                           attribute_time(F.col("attributes")).alias("event_time"))


PUSH_SCHEMA = "message struct<data: string, attributes: map<string, string>, message_id: string>, subscription string"


def decode_push(body: Column) -> Column:
    """The message struct of a push delivery body (``data``, ``attributes``, ``message_id``).

    A push body arrives URL-encoded: ``+`` and stray ``%`` signs are escaped
    before URL-decoding (so they survive it), trailing ``=`` are stripped,
    and the rest is parsed as JSON.  Invalid bodies give null.
    """
    escaped = F.regexp_replace(F.regexp_replace(body, "%(?![0-9A-Fa-f]{2})", "%25"), r"\+", "%2B")
    text = F.regexp_replace(F.try_url_decode(escaped), "=+$", "")
    return F.from_json(text, PUSH_SCHEMA)["message"]
