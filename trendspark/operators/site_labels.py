"""Spam labels of web sites from readers' reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def site_host(url: Column) -> Column:
    """Host of a URL in lower case, without user name and port; empty without ``://`` or for null."""
    authority = F.trim(F.regexp_extract(url, r"^(?s).*?://([^/?#]*)", 1))
    bare = F.regexp_replace(F.regexp_replace(authority, r"^(?s).*@", ""), r":[0-9]+\z", "")
    return F.coalesce(F.lower(F.trim(bare)), F.lit(""))


def covering_sites(host: Column) -> Column:
    """The host itself and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))


def _vote_changes(reports: DataFrame) -> DataFrame:
    """Per reported site, by how much its reports change the votes that the sites above it give.

    A reader's latest report on a host or any domain above it is their vote
    there.  So a report matters to a host only as a change against the same
    reader's vote one domain up, and the votes of a host are the sum of the
    changes along its domains.  Readers of a large site are thus never paired
    with all of its hosts.
    """
    verdict, site = F.lower(F.trim("verdict")), F.lower(F.trim("site"))
    latest = materialize(
        reports.select("reporter", site.alias("site"), verdict.alias("verdict"), "reported_at", "report_id")
        .where(F.col("reporter").isNotNull() & (F.col("site") != "") & F.col("verdict").isin("spam", "ok"))
        .groupBy("site", "reporter").agg(F.max(F.struct("reported_at", "report_id", "verdict")).alias("vote")))
    above = latest.select(F.col("site").alias("above"), "reporter", F.col("vote").alias("vote_above"))
    votes = (latest.withColumn("above", F.explode(F.array_distinct(covering_sites(F.col("site")))))
             .join(above, ["above", "reporter"]).groupBy("site", "reporter")
             .agg(F.max("vote_above")["verdict"].alias("now"),
                  F.max(F.when(F.col("above") != F.col("site"), F.col("vote_above")))["verdict"].alias("before")))

    def change(side: str) -> Column:
        now, before = (F.coalesce((F.col(c) == side).cast("long"), F.lit(0)) for c in ("now", "before"))
        return F.sum(now - before).alias(f"{side}_votes")

    return votes.groupBy("site").agg(change("spam"), change("ok"))


def label_hosts(hosts: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per distinct ``host`` where one side leads: ``spam``, ``spam_votes`` and ``ok_votes``.

    A report on a site covers its subdomains.  Each reader has one vote per
    host, their latest covering report.  Reports without a reader or site, or
    with another verdict than ``spam`` or ``ok``, do not count; case and
    surrounding spaces do not matter.  Empty and null hosts have no label.
    """
    named = hosts.select("host").where("host <> ''").distinct()
    votes = (named.withColumn("site", F.explode(F.array_distinct(covering_sites(F.col("host")))))
             .join(_vote_changes(reports), "site")
             .groupBy("host").agg(F.sum("spam_votes").alias("spam_votes"), F.sum("ok_votes").alias("ok_votes")))
    return votes.where("spam_votes <> ok_votes").select(
        "host", (F.col("spam_votes") > F.col("ok_votes")).alias("spam"), "spam_votes", "ok_votes")


def label_pages(pages: DataFrame, reports: DataFrame) -> DataFrame:
    """``pages`` with the ``host`` of their ``url`` and its label, null where readers give none.

    The labels are stored before the join, so that the pages of one large
    site can be split over tasks.
    """
    hosted = pages.withColumn("host", site_host(F.col("url")))
    return hosted.join(materialize(label_hosts(hosted, reports)), "host", "left")
