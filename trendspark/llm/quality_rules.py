"""Quality rules: fixed limits on text statistics, then robust outliers per language and source."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.session import materialize

SPACES, SYMBOLS, SENTENCE_SIGNS = " \t\n\x0b\f\r", "#*$%&|<>", ".,;:!?"
#: Words of the windows that count as repeated.
WINDOW = 5
#: Features of a text and the least standard deviation assumed for each; many texts have no spread at all in some.
FEATURES = {"word_length": 0.4, "symbols": 0.15, "repeats": 0.2, "capitals": 0.1, "signs": 0.15}
#: Share of the rows of a group that its estimate rests on, and what scales their covariance up to that of all
#: rows when five features are normal.
CORE_SHARE, CORE_SCALE = 0.75, 1.42
SUBSET_STEPS = 3
#: Slices into which the rows of each language and source are dealt, as one may hold a third of all rows.
SLICES = 32


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it occurs there."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column, count: Column) -> Column:
    """Words that lie in a window of five which the text holds at least twice."""
    def covered(grams: Column) -> Column:
        marked = F.sort_array(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = _bound(marked, lambda s: F.transform(F.filter(s, lambda x, j: (
            F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False)))), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(F.sort_array(places), start, lambda a, i: F.struct(
            (a["total"] + F.least(F.lit(WINDOW), i - a["last"])).alias("total"), i.alias("last")))["total"]

    grams = F.transform(F.sequence(F.lit(0), count - WINDOW), lambda i: F.xxhash64(*[words[i + k] for k in range(WINDOW)]))
    repeated = _bound(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))
    return F.when(count < WINDOW, 0).otherwise(repeated)


def _without(text: Column, signs: str) -> Column:
    return F.char_length(F.translate(text, signs, ""))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its counts; words are runs of characters other than ASCII white space.

    ``word_chars`` counts characters in words, ``n_dup_lines`` the lines with a
    word that equal an earlier line, ``n_repeat_words`` the words in five-word
    windows found twice or more.  Null texts count as empty.
    """
    others = [c for c in docs.columns if c != text_col]
    rows = docs.select(*others, F.coalesce(text_col, F.lit("")).alias("text"))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    inner = F.btrim(F.col("text"), F.lit(SPACES))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, f"[{SPACES}]+"))
    counts = _bound(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), _repeated_words(w, F.size(w)).cast("long").alias("n_repeat_words")))
    length = F.char_length("text")
    return rows.select(
        *others, counts.alias("counts"), _without(F.col("text"), SPACES).cast("long").alias("word_chars"),
        (length - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
        _bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        (length - _without(F.col("text"), string.ascii_uppercase)).alias("n_capitals"),
        (length - _without(F.col("text"), SENTENCE_SIGNS)).alias("n_signs"),
    ).select(*others, "counts.n_words", "word_chars", "n_symbols", "n_dup_lines", "counts.n_repeat_words", "n_capitals", "n_signs")


def _features() -> list[Column]:
    """Transformed statistics, smoothed so that short texts do not stand out by chance."""
    words, chars = F.col("n_words") + 20, F.col("word_chars") + 100
    return [(chars / words).alias("word_length"), F.sqrt(F.col("n_symbols") / words).alias("symbols"),
            F.sqrt(F.col("n_repeat_words") / words).alias("repeats"), F.sqrt(F.col("n_capitals") / chars).alias("capitals"),
            F.sqrt(F.col("n_signs") / words).alias("signs")]


def _strata(rows: DataFrame, min_rows: int) -> tuple[DataFrame, DataFrame]:
    """The stratum that judges each language and source, and the strata whose estimates its rows count for.

    A stratum is named by language and source, by the language, or by nothing
    for the whole corpus; the narrowest with enough rows judges.  The second
    table leaves out strata that judge nothing.
    """
    names = F.array("language", "origin")
    sizes = materialize(rows.groupBy("language", "origin").agg(F.count("*").alias("rows")))
    languages = sizes.groupBy("language").agg(F.sum("rows").alias("language_rows"))
    level = F.when(F.col("rows") >= min_rows, 2).when(F.col("language_rows") >= min_rows, 1).otherwise(0)
    judges = materialize(sizes.join(languages, "language").select("language", "origin", F.slice(names, 1, level).alias("stratum")))
    around = F.array(*[F.slice(names, 1, n) for n in range(3)])
    members = judges.select("language", "origin", F.explode(around).alias("stratum"))
    return judges, materialize(members.join(judges.select("stratum").distinct(), "stratum", "left_semi"))


def _estimate(core: DataFrame) -> DataFrame:
    """Centre of each stratum and the matrix that turns deviations into independent unit ones.

    The covariance S is factored as L L' column by column, and the rows of the
    inverse of L follow by substitution; all of it is arithmetic on one row
    per stratum.
    """
    names = list(FEATURES)
    moments = [F.avg(x).alias(f"m_{x}") for x in names]
    moments += [(F.covar_pop(a, b) * CORE_SCALE + (FEATURES[a] ** 2 if a == b else 0.0)).alias(f"s_{a}_{b}")
                for i, a in enumerate(names) for b in names[: i + 1]]
    table = materialize(core.groupBy("stratum").agg(*moments))
    for j, b in enumerate(names):
        done = names[:j]
        table = table.withColumn(f"l_{b}_{b}", F.sqrt(F.col(f"s_{b}_{b}") - sum((F.col(f"l_{b}_{k}") ** 2 for k in done), F.lit(0.0))))
        table = table.withColumns({f"l_{a}_{b}": (F.col(f"s_{a}_{b}") - sum(
            (F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}") for k in done), F.lit(0.0))) / F.col(f"l_{b}_{b}") for a in names[j + 1 :]})
    for i, a in enumerate(names):
        table = table.withColumn(f"w_{a}_{a}", 1 / F.col(f"l_{a}_{a}"))
        table = table.withColumns({f"w_{a}_{b}": -sum(
            (F.col(f"l_{a}_{k}") * F.col(f"w_{k}_{b}") for k in names[j:i]), F.lit(0.0)) / F.col(f"l_{a}_{a}")
            for j, b in enumerate(names[:i])})
    return materialize(table.select("stratum", *[f"m_{x}" for x in names],
                                    *[f"w_{a}_{b}" for i, a in enumerate(names) for b in names[: i + 1]]))


def _distance() -> Column:
    """Squared Mahalanobis distance of a row from the centre of its stratum, whose estimate is joined to it."""
    names = list(FEATURES)
    parts = [sum((F.col(f"w_{a}_{b}") * (F.col(b) - F.col(f"m_{b}")) for b in names[: i + 1]), F.lit(0.0)) ** 2
             for i, a in enumerate(names)]
    return sum(parts, F.lit(0.0)).alias("distance")


def _with_stratum(rows: DataFrame, strata: DataFrame, how: str = "inner") -> DataFrame:
    """``rows`` joined to what is known of their stratum, slice by slice, so that no task needs all rows of one stratum."""
    copies = strata.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    return rows.join(copies, ["stratum", "slice"], how)


def _core(judged: DataFrame) -> DataFrame:
    """The rows of each stratum that are nearest to its centre."""
    bar = judged.groupBy("stratum").agg(F.percentile_approx("distance", F.lit(CORE_SHARE), F.lit(1000)).alias("bar"))
    return _with_stratum(judged, bar).where("distance <= bar").drop("bar", "distance")


def judge_quality(docs: DataFrame, min_words: int = 10, max_repeat_percent: int = 20, max_distance: float = 20.5,
                  min_rows: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Text statistics of every document and whether it is kept.

    ``base_failed`` marks texts with fewer than ``min_words`` words or with more
    than ``max_repeat_percent`` of their words in repeated windows.  Among the
    others, a text goes if its features are further than ``max_distance``
    (squared Mahalanobis distance; 20.5 is the 99.9 % point for normal features)
    from the centre of its language and source.

    Centres and covariances are minimum-covariance-determinant estimates: from
    medians as a start, each step keeps the three quarters of the rows that lie
    nearest and estimates anew.  A language and source with fewer than
    ``min_rows`` documents is judged by the estimate of its whole language,
    large sources included, or of the whole corpus if need be.

    Null and empty texts have no words and fail.  Null languages and sources
    are groups of their own.  Each input row gives one row, repeated rows too;
    further columns are ignored.
    """
    kept = docs.select(id_col, F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("language"),
                       F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("origin"), F.col(text_col).alias("text"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    rows = materialize(text_statistics(kept).select("*", failed.alias("base_failed"), *_features()))
    sound = rows.where("not base_failed")
    judges, members = _strata(sound, min_rows)
    dealt = F.pmod(F.xxhash64(id_col), F.lit(SLICES)).cast("int").alias("slice")
    rows = rows.join(judges, ["language", "origin"], "left").select("*", dealt)
    sound = sound.join(members, ["language", "origin"]).select("stratum", dealt, *FEATURES)

    medians = sound.groupBy("stratum").agg(*[F.percentile_approx(x, F.lit(0.5), F.lit(1000)).alias(f"m_{x}") for x in FEATURES])
    start = sum((((F.col(x) - F.col(f"m_{x}")) / spread) ** 2 for x, spread in FEATURES.items()), F.lit(0.0))
    estimate = _estimate(_core(_with_stratum(sound, medians).select(*sound.columns, start.alias("distance"))))
    for _ in range(SUBSET_STEPS):
        estimate = _estimate(_core(_with_stratum(sound, estimate).select(*sound.columns, _distance())))

    columns = [id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return (_with_stratum(rows, estimate, "left").select(*columns, _distance())
            .select(*columns, (~F.col("base_failed") & (F.col("distance") <= max_distance)).alias("kept"), "distance"))
