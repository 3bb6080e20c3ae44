"""Mixing a corpus to target weights of source, language and topic by iterative proportional fitting."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import PrefixHashes, Slice, find_words, text_slices
from trendspark.llm.text_columns import with_fields
from trendspark.session import materialize

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
TOPIC_FEATURES = 256
#: Sweeps over all dimensions between two looks at how far the shares are off.
SWEEPS_PER_JOB = 4
#: Cells up to which their rates are sent to every task; more are joined by a shuffle.
BROADCAST_CELLS = 100_000


def _word_shares(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each row, and its hashed word counts, damped and scaled to length 1."""
    words = find_words(part)
    counts = np.diff(words.row_offsets)
    buckets = PrefixHashes(part.data).of(words.starts, words.ends) >> np.uint64(56)
    places = np.repeat(np.arange(part.rows), counts) * TOPIC_FEATURES + buckets.astype(np.int64)
    shares = np.sqrt(np.bincount(places, minlength=part.rows * TOPIC_FEATURES)).reshape(part.rows, TOPIC_FEATURES)
    return counts, shares / np.maximum(1e-9, np.linalg.norm(shares, axis=1))[:, None]


def _means_of(means: dict[str | None, np.ndarray], languages: list[str | None]) -> np.ndarray:
    nothing = np.zeros(TOPIC_FEATURES)
    return np.array([means.get(x, nothing) for x in languages]).reshape(-1, TOPIC_FEATURES)


@dataclass
class TopicModel:
    """Mean word use of each language, and centres of what documents add to the mean of their own."""

    means: dict[str | None, np.ndarray]
    centres: np.ndarray

    def nearest(self, shares: np.ndarray, languages: list[str | None]) -> np.ndarray:
        own = shares - _means_of(self.means, languages)
        return (own @ self.centres.T - (self.centres**2).sum(axis=1) / 2).argmax(axis=1).astype(np.int32)


def _language_means(texts: DataFrame) -> dict[str | None, np.ndarray]:
    """Mean word use of each language over all texts with words; sums are taken within each task first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str | None, np.ndarray] = {}
        for batch in batches:
            languages = batch.column("lang").to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column("text")):
                counts, shares = _word_shares(part)
                own = np.where(counts > 0, languages[part.first : part.first + part.rows], None)
                for language in set(own) - {None}:
                    held = shares[own == language]
                    sums[language] = sums.get(language, 0.0) + np.append(held.sum(axis=0), len(held))
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), pa.array(list(sums.values()), pa.list_(pa.float64()))],
                                         ["lang", "sums"])

    parts = texts.where("lang is not null").mapInArrow(run, "lang string, sums array<double>")
    totals = parts.select("lang", F.posexplode("sums")).groupBy("lang", "pos").agg(F.sum("col").alias("total"))
    rows = totals.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias("totals")).collect()
    return {r["lang"]: np.array(r["totals"][:-1]) / r["totals"][-1] for r in rows}  # one short vector per language


def fit_topics(docs: DataFrame, topics: int = 8, text_col: str = "text") -> TopicModel:
    """Clusters of word use within languages, fitted on all documents that have words.

    Topics are told apart by how a document departs from its language's mean,
    so that they cut across languages.  With fewer than two texts there is one topic.
    """
    # imported here because tasks import this module too, and have no use for it
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    texts = docs.where(F.col(text_col).isNotNull()).select("lang", F.col(text_col).alias("text"))
    means = _language_means(texts)

    def departures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for part in text_slices(batch.column("text")):
                counts, shares = _word_shares(part)
                left = (shares - _means_of(means, languages[part.first : part.first + part.rows]))[counts > 0]
                ends = pa.array(np.arange(len(left) + 1, dtype=np.int32) * TOPIC_FEATURES)
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, pa.array(left.ravel()))], ["features"])

    # every step of the fit reads the vectors again, and reads arrays much more slowly
    vectors = texts.mapInArrow(departures, "features array<double>").select(array_to_vector("features").alias("features")).persist()
    try:
        if len(vectors.take(2)) < 2:
            return TopicModel({}, np.zeros((1, TOPIC_FEATURES)))
        return TopicModel(means, np.array(KMeans(k=topics, seed=1, maxIter=10, solver="row").fit(vectors).clusterCenters()))
    finally:
        vectors.unpersist()


def add_topics(docs: DataFrame, model: TopicModel, text_col: str = "text") -> DataFrame:
    """Add ``topic`` (number of the nearest centre) and ``n_words``; the text stays."""
    kept = [f for f in docs.schema if f.name not in ("topic", "n_words")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang").to_pylist()
            for part in text_slices(batch.column(text_col)):
                counts, shares = _word_shares(part)
                topic = model.nearest(shares, languages[part.first : part.first + part.rows])
                own = batch.slice(part.first, part.rows)
                yield pa.RecordBatch.from_arrays([*(own.column(f.name) for f in kept), pa.array(topic), pa.array(counts)],
                                                 [*(f.name for f in kept), "topic", "n_words"])

    return docs.mapInArrow(run, with_fields(kept, {"topic": "int", "n_words": "long"}))


def flattened_shares(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """Target share of each value: its share of the tokens to a power, scaled to sum 1.

    A power of 1 keeps the corpus as it is, 0 gives every value the same share.
    """
    masses = cells.groupBy(dimension).agg(F.sum("tokens").alias("mass")).where("mass > 0")
    raised = masses.withColumn("share", F.pow("mass", F.lit(power)))
    total = raised.agg(F.sum("share")).first()[0] or 1.0
    return raised.select(dimension, (F.col("share") / total).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], sweeps: int = 32, tolerance: float = 0.005,
         keep_share: float = 0.0) -> DataFrame:
    """Scale the ``tokens`` of cells until their sums match the target shares of each dimension.

    ``cells`` has one row per combination of the dimensions.  ``targets`` maps
    a dimension to its values and shares; a value without a target gets
    weight 0.  Returns the cells with ``weight``, which sums to 1.  Sweeps end
    when no share is off by more than ``tolerance`` of its target, when they
    change nothing more, as with targets that no weights can meet, or after ``sweeps``.

    With ``keep_share`` the mix holds that share of all tokens, and no cell
    gives more than it has: full cells stay as they are, and only the open
    ones of a value are scaled to what is left of its target.
    """
    for dimension, target in targets.items():
        cells = cells.join(target.withColumnRenamed("share", f"{dimension}_share"), dimension, "left")
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0) if keep_share else 0.0
    room = F.col("tokens") / F.lit(total * keep_share) if total else F.lit(float("inf"))
    cells = cells.withColumn("weight", F.col("tokens").cast("double") / F.lit(total or 1.0)).withColumn("room", room)
    last = float("inf")
    for _ in range(0, sweeps, SWEEPS_PER_JOB):
        for _ in range(SWEEPS_PER_JOB):
            for dimension in targets:
                own = Window.partitionBy(dimension)
                full, share = F.col("weight") >= F.col("room"), F.coalesce(f"{dimension}_share", F.lit(0.0))
                cells = cells.withColumn("held", F.sum("weight").over(own)).withColumn(
                    "open", F.sum(F.when(~full, F.col("weight")).otherwise(0.0)).over(own))
                left = share - (F.col("held") - F.col("open"))  # of the target, beside the full cells
                factor = (F.when((left > 0) & full, 1.0).when((left > 0) & (F.col("open") > 0), left / F.col("open"))
                          .when(F.col("held") > 0, share / F.col("held")).otherwise(0.0))
                cells = cells.withColumn("factor", factor).withColumn(
                    "weight", F.least("room", F.col("weight") * F.col("factor"))).withColumn(
                    f"{dimension}_off", F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1)).otherwise(0.0))
        cells = materialize(cells)
        worst = cells.agg(F.max(F.greatest(*[f"{d}_off" for d in targets], F.lit(0.0)))).first()[0]
        if worst is None or worst <= tolerance or worst > 0.98 * last:
            break
        last = worst
    return cells.drop("factor", "room", "held", "open", *[f"{d}_{x}" for d in targets for x in ("share", "off")])


def unmet_targets(raked: DataFrame, targets: dict[str, DataFrame], tolerance: float = 0.02) -> DataFrame:
    """Targets that the raked weights miss by more than ``tolerance`` of them: ``dimension, value, share, reached``."""
    missed = None
    for dimension, target in targets.items():
        reached = raked.groupBy(dimension).agg(F.sum("weight").alias("reached"))
        rows = target.join(reached, dimension, "left").select(
            F.lit(dimension).alias("dimension"), F.col(dimension).cast("string").alias("value"), "share",
            F.coalesce("reached", F.lit(0.0)).alias("reached"))
        missed = rows if missed is None else missed.unionByName(rows)
    return missed.where(F.abs(F.col("reached") - F.col("share")) > tolerance * F.col("share"))


def _calibrate(cells: DataFrame, keep_share: float) -> float:
    """Factor on ``weight / tokens`` at which documents kept with that probability, at most 1, hold the wanted tokens.

    The expected tokens rise with the factor, so a grid of factors is narrowed
    twice, each time by one aggregate over the cells.
    """
    usable = cells.where("weight > 0 and tokens > 0")
    low, high, total = usable.agg(F.min(F.col("tokens") / F.col("weight")), F.max(F.col("tokens") / F.col("weight")),
                                  F.sum("tokens")).first()
    if not total:
        return 0.0
    low *= keep_share / 4
    wanted = keep_share * (cells.agg(F.sum("tokens")).first()[0])
    for _ in range(2):
        grid = np.geomspace(low, high, 64).tolist()
        sums = usable.agg(*[F.sum(F.least(F.col("tokens"), F.col("weight") * g)).alias(f"g{i}")
                            for i, g in enumerate(grid)]).first()
        place = next((i for i, s in enumerate(sums) if s >= wanted), len(grid) - 1)
        low, high = grid[max(0, place - 1)], grid[place]
    return high


def mix(docs: DataFrame, powers: dict[str, float] | None = None, targets: dict[str, DataFrame] | None = None,
        keep_share: float = 0.5, topics: TopicModel | None = None, id_col: str = "doc_id",
        text_col: str = "text") -> DataFrame:
    """Sample documents so that their words meet target shares of source, language and topic.

    Word counts of every document are summed into cells (source, lang, topic),
    the cells are raked to the targets, and each document is kept with the
    probability of its cell.  Probabilities are scaled so that about
    ``keep_share`` of all words stay.  A cell that would need more words than
    it has is kept whole, and other cells of its source, language and topic
    make up for it; the largest targets missed even so are logged, and
    ``unmet_targets`` lists them all.  ``targets`` gives shares by value; a dimension
    without them gets its own shares raised to a power (``powers``, by default
    0.5 for sources, 0.7 for languages and 0.5 for topics).

    Returns the sampled rows with all their columns and ``topic, n_words,
    weight`` (the cell's share of the mix) and ``probability``, which replace
    columns of those names.  Null sources and languages form values of their
    own.  Documents without words carry no weight to mix and are all kept.
    The draw depends only on id and text, so equal rows stay or go together
    and a rerun over the same files gives the same sample.
    """
    docs = docs.drop("topic", "n_words", "weight", "probability")
    tagged = add_topics(docs, topics or fit_topics(docs, text_col=text_col), text_col)
    cells = materialize(tagged.groupBy(*DIMENSIONS).agg(F.sum("n_words").alias("tokens"))
                        .withColumn("cell", F.xxhash64(*_keys())).withColumns({d: k for d, k in zip(DIMENSIONS, _keys())}))
    powers = {"source": 0.5, "lang": 0.7, "topic": 0.5} | (powers or {})
    targets = {d: flattened_shares(cells, d, powers[d]) for d in DIMENSIONS} | (targets or {})
    raked = rake(cells, {d: targets[d] for d in DIMENSIONS}, keep_share=keep_share)
    for row in unmet_targets(raked, targets).orderBy(F.desc(F.abs(F.col("reached") - F.col("share")))).limit(20).collect():
        log.warning("mix of %s %s: target share %.4f, reached %.4f", *row)
    factor = _calibrate(raked, keep_share)
    chance = F.when(F.col("tokens") > 0, F.least(F.lit(1.0), F.col("weight") * factor / F.col("tokens"))).otherwise(1.0)
    rates = raked.select("cell", "weight", chance.alias("probability"))
    if rates.count() <= BROADCAST_CELLS:
        rates = F.broadcast(rates)  # texts then stay where they are
    draw = (F.xxhash64(id_col, text_col, F.lit("mix")) / F.lit(2.0**64)) + 0.5
    return (tagged.withColumn("cell", F.xxhash64(*_keys())).join(rates, "cell").drop("cell")
            .where((F.col("n_words") == 0) | (draw < F.col("probability"))))


def _keys() -> list[Column]:
    """The dimensions as texts that tell a null from every value."""
    return [F.coalesce(F.concat(F.lit("="), F.col(d).cast("string")), F.lit("null")) for d in DIMENSIONS]
