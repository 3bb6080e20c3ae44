"""Jobs over web pages and what readers report about their sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.site_labels import label_pages
from ..sources.tables import read_table


def site_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Pages that readers' reports label as spam or not, with the votes of both sides."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    labelled = label_pages(pages, read_table(spark, folder, "site_reports"))
    return labelled.where("spam IS NOT NULL").select("page_id", "host", "spam", "spam_votes", "ok_votes")
