"""Toxicity scores from boosted trees over dense text features, calibrated by isotonic regression."""

from __future__ import annotations

from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import PrefixHashes, Slice, Words, text_slices
from trendspark.llm.text_columns import add_text_columns
from trendspark.session import materialize

if TYPE_CHECKING:  # tasks import this module too, and have no use for these
    from pyspark.ml.classification import GBTClassificationModel
    from pyspark.ml.regression import IsotonicRegressionModel

#: A lexicon term is a whole word or a beginning of so many bytes.
PREFIX_BYTES = (4, 5, 6, 7, 8)
#: Words of address in the languages of the corpus, as they stand in lower case.
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dein", "deine", "dich", "dir", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "tus", "usted", "ustedes",
                 "vosotros"]
#: Words between a lexicon word and a word of address that still count as near.
NEAR_WORDS = 5
FOLDS = 5
FEATURES = ["lexicon_density", "lexicon_weight", "strongest", "lexicon_words", "near_second_person", "second_person",
            "capitals", "capital_words", "punctuation", "exclamations", "obfuscation", "log_words"]

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER, _LETTER = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_MASKS = np.zeros(256, dtype=bool)  # signs that stand for letters inside disguised words
_MASKS[[ord(c) for c in "0123456789*@$!#%+_"]] = True


def _runs(part: Slice) -> Words:
    """Runs of letters and digits of each row."""
    inside = _ALNUM[part.data]
    before, after = np.zeros(len(inside) + 1, dtype=bool), np.zeros(len(inside) + 1, dtype=bool)
    before[1:], after[:-1] = inside, inside
    before[part.offsets] = after[part.offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    return Words(starts, np.flatnonzero(inside & ~after[1:]) + 1, np.searchsorted(starts, part.offsets))


def _terms(part: Slice, words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """Word indexes and hashes of the whole words, then of the beginnings of longer ones."""
    hashes = PrefixHashes(part.data)
    found = [(np.arange(len(words.starts)), hashes.of(words.starts, words.ends))]
    for size in PREFIX_BYTES:
        longer = np.flatnonzero(words.ends - words.starts > size)
        starts = words.starts[longer]
        found.append((longer, hashes.of(starts, starts + size) ^ np.uint64(size)))
    return found


def _hash_words(words: list[str]) -> np.ndarray:
    part = next(text_slices(pa.array(words)))
    return np.sort(PrefixHashes(part.data).of(part.offsets[:-1], part.offsets[1:]))


@dataclass
class Lexicon:
    """Sorted term hashes with the log-odds of toxic against clean documents for each fold left out, and for none."""

    terms: np.ndarray
    weights: np.ndarray

    def look_up(self, hashes: np.ndarray, fold: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, self.weights[fold, at], 0.0)


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _features(lexicon: Lexicon, folds: np.ndarray | None, part: Slice) -> np.ndarray:
    """Feature matrix of a slice; ``folds`` names the part of the lexicon's own sample to leave out for each row."""
    words = _runs(part)
    counts = np.diff(words.row_offsets)
    row_of = np.repeat(np.arange(part.rows), counts)
    weights = np.zeros(len(row_of))
    terms = _terms(part, words)
    if len(lexicon.terms):
        for at, hashes in terms:
            fold = np.full(len(at), FOLDS) if folds is None else folds[row_of[at]]
            weights[at] = np.maximum(weights[at], lexicon.look_up(hashes, fold))
    hit = weights > 0
    whole = terms[0][1]
    place = np.minimum(np.searchsorted(_ADDRESS, whole), len(_ADDRESS) - 1)
    address = _ADDRESS[place] == whole
    seen = np.concatenate([[0], np.cumsum(address)])
    index = np.arange(len(row_of))
    low = np.maximum(index - NEAR_WORDS, words.row_offsets[:-1][row_of])
    high = np.minimum(index + NEAR_WORDS + 1, words.row_offsets[1:][row_of])
    near = hit & (seen[high] > seen[low])
    strongest = np.zeros(part.rows)
    np.maximum.at(strongest, row_of[hit], weights[hit])

    data, offsets = part.data, part.offsets
    letters, upper = _LETTER[data], _UPPER[data]
    caps = np.concatenate([[0], np.cumsum(upper)])
    length = words.ends - words.starts
    shouted = (length > 1) & (caps[words.ends] - caps[words.starts] == length)
    masked = np.zeros(len(data), dtype=bool)
    masked[1:-1] = _MASKS[data[1:-1]] & letters[:-2] & letters[2:]
    n_words, n_bytes = np.maximum(1, counts), np.maximum(1, np.diff(offsets))
    per_word = lambda x: _sums(x, words.row_offsets) / n_words
    return np.stack([
        per_word(hit), per_word(weights), strongest, _sums(hit, words.row_offsets), per_word(near), per_word(address),
        _sums(upper, offsets) / np.maximum(1, _sums(letters, offsets)), per_word(shouted),
        _sums(~_ALNUM[data] & (data > 32), offsets) / n_bytes, _sums(data == 33, offsets) / n_bytes,
        _sums(masked, offsets) / n_words, np.log1p(counts)], axis=1)


_ADDRESS = _hash_words(SECOND_PERSON)


@dataclass
class ToxicityModel:
    """A lexicon, the trees over the features, and the curve from their scores to probabilities.

    ``trees`` is None when the labels held one class only; ``share`` is then every text's score.
    """

    lexicon: Lexicon
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None
    share: float


def _sample(docs: DataFrame, labels: DataFrame, rows_per_class: int, id_col: str, text_col: str) -> DataFrame:
    """For each label the documents whose texts have the smallest hashes, equal texts once.

    Only ids and hashes meet the labels; the few texts chosen are then picked out of the documents.
    """
    texts = docs.where(F.col(text_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    keys = (texts.select("id", "key").join(labels.where("toxic in (0, 1)").select(F.col(id_col).alias("id"), "toxic"), "id")
            .groupBy("key").agg(F.max("toxic").cast("int").alias("toxic"), F.min("id").alias("id")))
    chosen = [keys.where(F.col("toxic") == label).orderBy("key").limit(rows_per_class) for label in (0, 1)]
    return (texts.join(F.broadcast(chosen[0].union(chosen[1])), ["id", "key"]).dropDuplicates(["key"])
            .withColumn("fold", F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int")))


def _learn_lexicon(sample: DataFrame, classes: np.ndarray, max_terms: int) -> Lexicon:
    """Terms that more toxic than clean documents hold; ``classes`` has the documents of each fold and label."""
    def count(batches):
        for batch in batches:
            group = (batch.column("fold").to_numpy() * 2 + batch.column("toxic").to_numpy()).astype(np.int64)
            for part in text_slices(batch.column("text")):
                words = _runs(part)
                row_of = np.repeat(np.arange(part.rows), np.diff(words.row_offsets))
                terms = _terms(part, words)
                term = np.concatenate([hashes for _, hashes in terms])
                row = np.concatenate([row_of[at] for at, _ in terms])
                order = np.lexsort((row, term))
                term, row = term[order], row[order]
                fresh = np.append(True, (term[1:] != term[:-1]) | (row[1:] != row[:-1]))[: len(term)]
                term, own = term[fresh], group[part.first + row[fresh]]
                starts = np.flatnonzero(np.append(True, term[1:] != term[:-1])[: len(term)])
                if len(starts):
                    table = np.add.reduceat(np.eye(2 * FOLDS, dtype=np.int64)[own], starts, axis=0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(term[starts].view(np.int64)), *map(pa.array, np.ascontiguousarray(table.T))],
                        ["term", *columns])

    columns = [f"n{i}" for i in range(2 * FOLDS)]
    counted = sample.select("text", "fold", "toxic").mapInArrow(
        count, "term long, " + ", ".join(f"{c} long" for c in columns))
    toxic = sum((F.col(c) for c in columns[1::2]), F.lit(0))
    clean = sum((F.col(c) for c in columns[::2]), F.lit(0))
    n_clean, n_toxic = classes.sum(axis=0)
    rows = (counted.groupBy("term").agg(*[F.sum(c).alias(c) for c in columns])
            .where((toxic >= max(3, 0.003 * n_toxic)) & (toxic / n_toxic > 8 * clean / n_clean))
            .orderBy(toxic.desc(), "term").limit(max_terms).toPandas().to_numpy(dtype=np.int64).reshape(-1, 1 + 2 * FOLDS))
    rows = rows[np.argsort(rows[:, 0].view(np.uint64))]
    counts = rows[:, 1:].reshape(-1, FOLDS, 2).astype(float)
    weights = []
    for fold in range(FOLDS + 1):
        rest = np.arange(FOLDS) != fold
        found, of = counts[:, rest].sum(axis=1), classes[rest].sum(axis=0)
        odds = np.log((found[:, 1] + 0.1) / (of[1] + 1)) - np.log((found[:, 0] + 0.5) / (of[0] + 1))
        weights.append(np.where((found[:, 1] >= 2) & (odds > 1.5), odds, 0.0))
    return Lexicon(rows[:, 0].copy().view(np.uint64), np.array(weights))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4000, max_terms: int = 20_000,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Learn from the texts of ``docs`` and the ``toxic`` values (1 or 0) that ``labels`` has for their ids.

    Other values, null texts and documents without a label are left out.  At
    most ``rows_per_class`` different texts of each label are used, chosen by
    hash, and at most ``max_terms`` lexicon terms.  The features of a sampled
    document leave out what its own fold taught the lexicon.  One fold is kept
    from the trees and sets the calibration curve.
    """
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.regression import IsotonicRegression

    sample = materialize(_sample(docs, labels, rows_per_class, id_col, text_col))
    classes = np.zeros((FOLDS, 2))
    for row in sample.groupBy("fold", "toxic").count().collect():
        classes[row["fold"], row["toxic"]] = row["count"]
    n_clean, n_toxic = classes.sum(axis=0)
    if not n_clean or not n_toxic:
        return ToxicityModel(Lexicon(np.zeros(0, np.uint64), np.zeros((FOLDS + 1, 0))), None, None, float(n_toxic > 0))
    lexicon = _learn_lexicon(sample, classes, max_terms)

    def describe(batches):
        for batch in batches:
            folds = batch.column("fold").to_numpy()
            for part in text_slices(batch.column("text")):
                own = slice(part.first, part.first + part.rows)
                values = _features(lexicon, folds[own], part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("toxic").slice(part.first, part.rows), batch.column("fold").slice(part.first, part.rows),
                     pa.array(list(values))], ["toxic", "fold", "values"])

    rows = materialize(sample.select("toxic", "fold", "text").mapInArrow(
        describe, "toxic int, fold int, values array<double>")).select(
        F.col("toxic").cast("double").alias("label"), "fold", array_to_vector("values").alias("features"))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=1).fit(rows.where("fold > 0"))
    judged = trees.transform(rows).select("label", _probability().alias("features"), "fold")
    held = judged.where("fold = 0")
    both = held.select("label").distinct().count() == 2
    return ToxicityModel(lexicon, trees, IsotonicRegression().fit(held if both else judged), n_toxic / (n_clean + n_toxic))


def _probability() -> Column:
    from pyspark.ml.functions import vector_to_array

    return vector_to_array("probability")[1]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) and ``predicted`` (1 from 0.5 on, else 0) for whole texts.

    Null and empty texts are scored too, by features that are all zero.  The
    text column is left out; all other columns stay, but for those of the new
    names.
    """
    from pyspark.ml.functions import array_to_vector

    docs = docs.drop("score", "predicted", "features", "values", "rawPrediction", "probability", "prediction")
    if model.trees is None:
        scored = docs.drop(text_col).withColumn("score", F.lit(model.share))
    else:
        lexicon = model.lexicon
        rows = add_text_columns(docs, text_col, {"values": "array<double>"},
                                lambda part, _: [pa.array(list(_features(lexicon, None, part)))])
        judged = (model.trees.transform(rows.withColumn("features", array_to_vector("values")))
                  .withColumn("raw", _probability()).drop("features", "values", "rawPrediction", "probability", "prediction"))
        curve = model.curve.setFeaturesCol("raw").setPredictionCol("calibrated")
        # the curve is flat in places; there the trees' own score orders the texts, without crossing 0.5
        side = F.when(F.col("calibrated") >= 0.5, 0.5).otherwise(0.0)
        blend = 0.98 * (F.col("calibrated") - side) + 0.0099 * F.col("raw")
        scored = curve.transform(judged).withColumn("score", side + blend).drop("raw", "calibrated")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
