"""Row filters over entities and posts driven by configured term lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.posts import is_repost
from ..functions.terms import TermList, any_matches, matches


def filter_entities(df: DataFrame, terms: TermList, keep: bool = False, entity: str = "entity") -> DataFrame:
    """Deny (``keep=False``) or allow (``keep=True``) entities on a list, ignoring case.

    A null list passes every row in both modes.
    """
    if terms.is_null:
        return df
    hit = matches(F.col(entity), terms)
    return df.where(hit) if keep else df.where(~hit)


def filter_tracked(posts: DataFrame, entity_array: str, terms: TermList) -> DataFrame:
    """Posts whose entity array holds any tracked term, ignoring case.

    With a null list nothing is tracked and no post passes.
    """
    return posts.where(any_matches(F.col(entity_array), terms))


def drop_reposts(posts: DataFrame, post: str = "post") -> DataFrame:
    """Posts that are not retweets (``retweeted_status`` missing or null)."""
    return posts.where(~is_repost(F.col(post)))
