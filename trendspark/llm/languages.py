"""Language identification: the language family first, then one-versus-one machines within it."""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import Slice
from trendspark.llm.text_columns import add_text_columns
from trendspark.session import materialize

#: Families of languages by ISO 639-1 code; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"],
    "romance": ["es", "fr", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "be", "pl", "cs", "sk", "bg", "sr", "hr", "sl", "mk"],
    "turkic": ["tr", "az", "kk", "uz"],
    "uralic": ["fi", "et", "hu"],
    "indo-aryan": ["hi", "bn", "mr", "ur", "pa", "gu", "ne"],
    "semitic": ["ar", "he", "mt"],
}
#: Hashed features of a text, and the prediction for texts without letters.
FEATURES, UNDETERMINED = 1024, "und"

_SYMBOLS = np.zeros(256, dtype=np.uint32)  # letters without case and bytes beyond ASCII; all else is 0
_SYMBOLS[97:123] = _SYMBOLS[65:91] = np.arange(1, 27)
_SYMBOLS[128:] = 27 + np.arange(128) % 37
_BUCKETS = np.random.default_rng(11).integers(0, FEATURES, 1 << 18)


@dataclass
class LanguageModel:
    """Linear machines over hashed character trigrams, each telling two groups of languages apart."""

    languages: list[str]
    families: dict[str, list[str]]
    pairs: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0)))
    intercepts: np.ndarray = field(default_factory=lambda: np.zeros(0))


def _trigrams(part: Slice) -> np.ndarray:
    """Code of the trigram at each byte; 0 where it would leave the row or holds no letter."""
    symbols = np.append(_SYMBOLS[part.data], np.zeros(2, dtype=np.uint32))
    codes = symbols[:-2] << 12 | symbols[1:-1] << 6 | symbols[2:]
    for back in (1, 2):
        ends = part.offsets[1:] - back
        codes[ends[ends >= part.offsets[:-1]]] = 0
    return codes


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _frequencies(part: Slice, _: pa.Array) -> list[pa.Array]:
    codes = _trigrams(part)
    rows = []
    for a, b in zip(part.offsets[:-1], part.offsets[1:]):
        own = codes[a:b]
        own = own[own > 0]
        rows.append(np.bincount(_BUCKETS[own], minlength=FEATURES) * (100 / max(1, len(own))))
    values = pa.array(np.concatenate(rows))
    return [pa.ListArray.from_arrays(np.arange(0, len(values) + 1, FEATURES, dtype=np.int32), values)]


def _sample(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """For each language the rows whose texts have the smallest hashes, equal texts once."""
    texts = labelled.where("lang is not null and text is not null").select("lang", F.xxhash64("text").alias("key"))
    order = Window.partitionBy("lang").orderBy("key")
    chosen = texts.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= rows_per_language)
    rows = labelled.withColumn("key", F.xxhash64("text")).join(F.broadcast(chosen.select("lang", "key")), ["lang", "key"])
    return rows.select("lang", "key", "text")


def fit_languages(labelled: DataFrame, rows_per_language: int = 600) -> LanguageModel:
    """Learn to tell the values of ``lang`` apart from ``text``.

    The fit uses at most ``rows_per_language`` different texts of each
    language, chosen by hash.  Rows with a null text or language are left
    out.  Without any row the model knows no language.
    """
    # imported here because tasks import this module too, and have no use for it
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector

    sample = materialize(add_text_columns(_sample(labelled, rows_per_language).dropDuplicates(["lang", "key"])
                                          .select("lang", "text"), "text", {"grams": "array<double>"}, _frequencies)
                         .withColumn("features", array_to_vector("grams")).drop("grams"))
    languages = sorted(r.lang for r in sample.select("lang").distinct().collect())
    family_of = {language: name for name, members in FAMILIES.items() for language in members}
    families: dict[str, list[str]] = {}
    for language in languages:
        families.setdefault(family_of.get(language, language), []).append(language)
    contests = [(f"family {a}", f"family {b}", families[a], families[b]) for a, b in combinations(families, 2)]
    contests += [(a, b, [a], [b]) for members in families.values() for a, b in combinations(members, 2)]
    model = LanguageModel(languages, families)
    machine = LinearSVC(maxIter=40, regParam=1e-4, standardization=False)
    fitted = []
    for a, b, first, second in contests:
        rows = sample.where(F.col("lang").isin(first + second)).select(
            "features", F.col("lang").isin(first).cast("double").alias("label"))
        fitted.append(machine.fit(rows))
        model.pairs.append((a, b))
    if fitted:
        model.weights = np.array([m.coefficients.toArray() for m in fitted]).T
        model.intercepts = np.array([m.intercept for m in fitted])
    return model


def _choose(margins: dict[tuple[str, str], np.ndarray], names: list[str], rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the name that wins most contests in each row (ties: larger total margin), and its least margin."""
    votes, least = np.zeros((rows, len(names))), np.full((rows, len(names)), np.inf)
    for (a, b), margin in margins.items():
        for name, own in ((a, margin), (b, -margin)):
            i = names.index(name)
            votes[:, i] += (own > 0) + 1e-3 * np.tanh(own)
            least[:, i] = np.minimum(least[:, i], own)
    best = votes.argmax(axis=1)
    return best, least[np.arange(rows), best]


def _has_letter(part: Slice, texts: pa.Array) -> np.ndarray:
    known = _row_sums((_SYMBOLS[part.data] > 0) & (part.data < 128), part.offsets) > 0
    for i in np.flatnonzero(~known & (np.diff(part.offsets) > 0)):
        known[i] = bool(regex.search(r"\p{L}", texts[i].as_py()))
    return known


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, from the smallest margin on the way) for whole texts.

    Texts that are null or without letters, and all texts when the model knows
    no language, are ``und`` with score 0.  The text column is left out; all
    other columns stay, but for those of the two new names.
    """
    table = model.weights[_BUCKETS].astype(np.float32)
    table[0] = 0
    pairs, languages = model.pairs, model.languages

    def convert(part: Slice, texts: pa.Array) -> list[pa.Array]:
        rows = part.rows
        if not languages:
            return [pa.array([UNDETERMINED] * rows), pa.array(np.zeros(rows))]
        codes = _trigrams(part)
        counts = np.maximum(1, _row_sums(codes > 0, part.offsets))
        margins = {pair: _row_sums(table[:, i][codes], part.offsets) * 100 / counts + model.intercepts[i]
                   for i, pair in enumerate(pairs)}
        names = [f"family {name}" for name in model.families]
        family, margin = _choose({p: m for p, m in margins.items() if p[0] in names}, names, rows)
        found, least = np.empty(rows, dtype=object), np.full(rows, np.inf)
        for i, members in enumerate(model.families.values()):
            own = family == i
            best, inner = _choose({p: m[own] for p, m in margins.items() if p[0] in members}, members, own.sum())
            found[own], least[own] = np.array(members, dtype=object)[best], np.minimum(margin[own], inner)
        letters = _has_letter(part, texts)
        found[~letters] = UNDETERMINED
        score = np.where(letters, 1 / (1 + np.exp(-2 * np.clip(least, -20, 20))), 0.0)
        return [pa.array(found.tolist(), pa.string()), pa.array(score)]

    return add_text_columns(docs, text_col, {"lang_pred": "string", "score": "double"}, convert)
