"""Configured term lists (track, deny and allow lists).

A list is its ``terms`` text split on commas, with no trimming: a piece with a
leading or trailing space matches no entity.  An entity matches a piece when
both are equal ignoring case.  A null list matches nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TermList:
    """The lower-cased pieces of one configured list; ``None`` when the list is null or absent."""

    name: str
    terms: tuple[str, ...] | None

    @property
    def is_null(self) -> bool:
        return self.terms is None


def load_terms(lists: DataFrame, name: str) -> TermList:
    """Read list ``name`` from a ``filter_lists`` frame (one row per list name).

    The list's one ``terms`` text is fetched and split on commas; empty pieces
    are dropped.  The pieces become a literal set of any size, which the
    generated code looks up by hash, in batch jobs and streams alike.
    """
    rows = lists.where(F.col("list_name") == name).select("terms").limit(2).collect()
    if not rows or rows[0]["terms"] is None:
        return TermList(name, None)
    if len(rows) > 1:
        raise ValueError(f"list {name!r} is configured more than once")
    return TermList(name, tuple(sorted({t.lower() for t in rows[0]["terms"].split(",") if t != ""})))


def matches(entity: Column, terms: TermList) -> Column:
    """Case-blind membership of ``entity`` in a list (false for a null list)."""
    if not terms.terms:
        return F.lit(False)
    return F.lower(entity).isin(list(terms.terms))


def any_matches(entities: Column, terms: TermList) -> Column:
    """True when any element of an entity array is in the list."""
    return F.coalesce(F.exists(entities, lambda e: matches(e, terms)), F.lit(False))
