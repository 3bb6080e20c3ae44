"""Hashtag and mention occurrences of a post.

An entity is a sigil plus a lower-cased name: ``@`` + the mention's
``screen_name``, ``#`` + the hashtag's ``text``.  Mentions come before hashtags,
repeats within a post are kept, and null or missing arrays give nothing.  Text,
URLs and symbols are never read.  A quoted post's entities can be added at the
quoting post's time (one level only); ``retweeted_status`` is never followed.
All of it is array expressions in one projection, exploded once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

POST_MARKER = "total_tweets"



def _empty_strings() -> Column:
    return F.array().cast(T.ArrayType(T.StringType()))


def _names(items: Column, field: str, sigil: str) -> Column:
    present = F.filter(items, lambda x: x[field].isNotNull())
    return F.coalesce(F.transform(present, lambda x: F.concat(F.lit(sigil), F.lower(x[field]))), _empty_strings())


def entity_names(entities: Column) -> Column:
    """Mentions then hashtags of one ``entities`` struct, as entity strings."""
    return F.concat(_names(entities["user_mentions"], "screen_name", "@"),
                    _names(entities["hashtags"], "text", "#"))


def entity_array(post: Column, include_quoted: bool = True) -> Column:
    """All entity strings of a post, the quoted post's after its own."""
    own = entity_names(post["entities"])
    if not include_quoted:
        return own
    return F.concat(own, entity_names(post["quoted_status"]["entities"]))


def sourced_entity_array(post: Column) -> Column:
    """Entities with their source, ``post`` or ``quoted``, as an array of structs."""
    def tag(arr: Column, source: str) -> Column:
        return F.transform(arr, lambda e: F.struct(e.alias("entity"), F.lit(source).alias("source")))
    return F.concat(tag(entity_names(post["entities"]), "post"),
                    tag(entity_names(post["quoted_status"]["entities"]), "quoted"))


def extract_entities(posts: DataFrame, include_quoted: bool = True, post: str = "post",
                     keep: tuple[str, ...] = ("id", "event_time")) -> DataFrame:
    """One row per entity occurrence: the ``keep`` columns plus ``entity``."""
    return posts.select(*keep, F.explode(entity_array(F.col(post), include_quoted)).alias("entity"))


def extract_sourced_entities(posts: DataFrame, post: str = "post",
                             keep: tuple[str, ...] = ("id", "event_time")) -> DataFrame:
    """Occurrences including the quoted post's, with a ``source`` column."""
    return (posts.select(*keep, F.explode(sourced_entity_array(F.col(post))).alias("_e"))
                 .select(*keep, "_e.entity", "_e.source"))


def with_post_marker(posts: DataFrame, post: str = "post", label: str = POST_MARKER,
                     keep: tuple[str, ...] = ("id", "event_time")) -> DataFrame:
    """Entity occurrences plus one ``label`` row per post (bag union, nothing removed).

    The marker is appended to each post's entity array before the single
    explode, so the union costs no second scan.
    """
    names = F.array_append(entity_array(F.col(post), True), F.lit(label))
    return posts.select(*keep, F.explode(names).alias("entity"))
