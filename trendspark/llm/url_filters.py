"""URL filters: a configured list of sites, and association rules mined from labelled URLs for all others."""

from __future__ import annotations

import math
import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.operators.site_labels import site_host
from trendspark.session import materialize

BLOCKED = "=block"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of a URL; both empty without ``://`` or for null."""
    pattern = r"^(?s).*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def listed_rule(host: Column, path: Column, rules: dict[str, str]) -> tuple[Column, Column]:
    """Longest matching rule of a configured list and its verdict, null without one.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``.  A rule fits its
    host and all subdomains where the URL's path starts with the rule's.
    """
    found, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        site, slash, folder = rule.partition("/")
        fits = ((host == site) | host.endswith("." + site)) & path.startswith(slash + folder)
        found, verdict = F.when(fits, rule).otherwise(found), F.when(fits, rules[rule]).otherwise(verdict)
    return found, verdict


def url_tokens(url: Column, path: Column) -> Column:
    """Distinct tokens of a URL: all labels of the host, and all segments of the path with digits as ``0``."""
    labels = F.filter(F.split(site_host(url), r"\."), lambda x: x != "")
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    return F.coalesce(F.array_distinct(F.concat(
        F.transform(labels, lambda x: F.concat(F.lit("host "), x)),
        F.transform(segments, lambda s: F.concat(F.lit("path "), F.regexp_replace(s, "[0-9]+", "0"))))), F.array().cast("array<string>"))


def _token_groups(labelled: DataFrame, least: int, min_confidence: float) -> DataFrame:
    """Tokens that can be part of a rule, with the ``group`` of tokens that occur in the same URLs.

    A token needs ``least`` blocked URLs.  The tokens of a group are
    interchangeable in every rule, so one of them stands for all.  ``alone``
    marks tokens that imply a block without others.
    """
    sets = labelled.groupBy("tokens").agg(F.count("*").alias("urls"), F.count_if("blocked").alias("bad"))
    return materialize(
        sets.select("urls", "bad", F.xxhash64("tokens").alias("h1"), F.xxhash64(F.lit(1), "tokens").alias("h2"),
                    F.explode("tokens").alias("token"))
        .groupBy("token").agg(F.sum("urls").alias("urls"), F.sum("bad").alias("bad"), F.bit_xor("h1").alias("h1"), F.bit_xor("h2").alias("h2"))
        .where(F.col("bad") >= least)
        .select("token", F.min("token").over(Window.partitionBy("urls", "bad", "h1", "h2")).alias("group"),
                (F.col("bad") >= F.col("urls") * min_confidence).alias("alone")))


def _grouped(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """``sets`` (distinct ``tokens``) with the token groups they hold: those that decide alone, and the others."""
    return (sets.withColumn("token", F.explode("tokens")).join(groups, "token").groupBy("tokens")
            .agg(F.collect_set(F.when(F.col("alone"), F.col("group"))).alias("decisive"),
                 F.collect_set(F.when(~F.col("alone"), F.col("group"))).alias("others")))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float, min_urls: int) -> tuple[DataFrame, DataFrame]:
    """Token groups, and the combinations of them that imply a block: ``needed`` and the rarest part as ``rarest``.

    ``labelled`` has ``tokens`` and ``blocked``.  Frequent combinations come
    from FP-growth; a rule needs the support (share of the URLs that hold the
    combination and are blocked, and ``min_urls`` of them) and the confidence
    (share of blocked URLs among those that hold it).  Rules that hold a
    smaller rule are left out.

    A token that implies a block by itself is a basket of its own, since no
    larger rule needs it.  This keeps the number of frequent combinations
    small where a blocked site has many long URLs.
    """
    total = labelled.count()
    least = max(min_urls, math.ceil(min_support * total))
    groups = _token_groups(labelled, least, min_confidence)
    held = materialize(_grouped(labelled.select("tokens").distinct(), groups))
    baskets = F.concat(F.transform("decisive", lambda g: F.array(g)), F.array("others"))
    items = materialize(labelled.join(held, "tokens").select("blocked", F.explode(baskets).alias("basket")).where(F.size("basket") > 0)
                        .select(F.when(F.col("blocked"), F.concat("basket", F.array(F.lit(BLOCKED)))).otherwise(F.col("basket")).alias("items")))
    support = min(1.0, (least - 0.5) / max(items.count(), 1))
    mined = FPGrowth(itemsCol="items", minSupport=support, minConfidence=min_confidence).fit(items)
    rules = materialize(mined.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCKED)))
                        .select(F.array_sort("antecedent").alias("needed")))
    single = mined.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("part"), "freq")
    keyed = materialize(rules.withColumn("part", F.explode("needed")).join(single, "part").groupBy("needed")
                        .agg(F.min_by("part", F.struct("freq", "part")).alias("rarest")))
    smaller = keyed.select(F.col("needed").alias("inner"), F.col("rarest").alias("part"))
    wider = (keyed.withColumn("part", F.explode("needed")).join(smaller, "part")
             .where((F.size("inner") < F.size("needed")) & (F.size(F.array_except("inner", "needed")) == 0)).select("needed"))
    return groups, keyed.join(wider.distinct(), "needed", "left_anti")


def judge_urls(pages: DataFrame, rules: dict[str, str], min_support: float = 0.001, min_confidence: float = 0.95,
               min_urls: int = 5, url_col: str = "url", label_col: str = "spam") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) to every row.

    The longest fitting rule of the configured list decides.  Other URLs are
    blocked if they hold a mined combination of tokens, that is one under
    which nearly all labelled URLs are unwanted; else they are allowed.
    ``label_col`` is true for unwanted URLs, false for sound ones and null
    where nothing is known; the list's own verdicts are not learned from.
    New columns replace those of the same names; all other columns stay,
    repeated rows too.  Null and malformed URLs have an empty host and path,
    no rule, and are allowed.

    Mined rules are found through an index from their rarest token, on
    distinct token sets.  Their verdicts are stored before they are joined,
    so that the URLs of a large site can be split over tasks.
    """
    host, path = url_parts(F.col(url_col))
    listed, verdict = listed_rule(F.col("host"), F.col("path"), rules)
    others = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    inner = F.struct(*[F.col(c) for c in others]).alias("page")
    urls = (pages.select(inner, F.col(label_col).alias("blocked"), F.col(url_col).alias("url"), host.alias("host"), path.alias("path"))
            .select("page", "blocked", "host", "path", listed.alias("rule"), verdict.alias("listed"),
                    url_tokens(F.col("url"), F.col("path")).alias("tokens")))
    groups, mined = mine_rules(urls.where("blocked IS NOT NULL").select("tokens", "blocked"), min_support, min_confidence, min_urls)
    open_sets = _grouped(urls.where("listed IS NULL").select("tokens").distinct(), groups)
    matched = materialize(
        open_sets.select("tokens", F.concat("decisive", "others").alias("held")).withColumn("rarest", F.explode("held"))
        .join(mined, "rarest").where(F.size(F.array_except("needed", "held")) == 0).select("tokens").distinct())
    return urls.join(matched.withColumn("mined", F.lit("block")), "tokens", "left").select(
        "page.*", "host", "path", "rule", F.coalesce("listed", "mined", F.lit("allow")).alias("verdict"))
