"""Removal of byte passages that occur more than once in a corpus, found with sharded suffix arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.bytes_text import PrefixHashes, PrimeHashes, Slice, text_slices
from trendspark.llm.grouping import key_groups
from trendspark.llm.suffix_arrays import byte_words, common_prefixes, found_in, suffix_array
from trendspark.llm.text_columns import with_fields
from trendspark.session import materialize

#: Bytes of a shard that get one suffix array, and stretches of one landmark sorted together.
SHARD_BYTES, BLOCK_STRETCHES = 500_000, 1_000


def _sliding(values: np.ndarray, width: int, least: bool) -> np.ndarray:
    """Minimum or maximum of each window of ``width`` values, by running values inside fixed blocks."""
    choose = np.minimum if least else np.maximum
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, values[-1], dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = choose.accumulate(blocks, axis=1).ravel()
    behind = choose.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return choose(behind[:count], ahead[width - 1 : width - 1 + count])


def _stretches(part: Slice, length: int) -> tuple[np.ndarray, ...]:
    """Runs of start positions whose ``length``-byte strings share a landmark.

    The landmark of a string is the smallest hash among its short grams, so
    equal strings have equal landmarks wherever they occur.  Returns the
    landmark, the hash of the bytes that the run's strings cover, the row, the
    first start, the number of starts, and whether the landmark's gram occurs
    again in the same row (then a run may repeat a string by itself).
    """
    gram = max(1, length // 8)
    width = length - gram + 1
    if len(part.data) < length:
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    hashes = PrefixHashes(part.data, exact=True)
    at = np.arange(len(part.data) - gram + 1)
    grams = hashes.of(at, at + gram)
    landmarks = _sliding(grams, width, least=True)
    row_of = np.repeat(np.arange(part.rows), np.diff(part.offsets))[: len(landmarks)]
    starts = np.flatnonzero(np.arange(len(landmarks)) + length <= part.offsets[1:][row_of])
    if not len(starts):
        return tuple(np.zeros(0, dtype=np.int64) for _ in range(6))
    keys, rows = landmarks[starts], row_of[starts]
    cut = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1]) | (np.diff(starts) > 1)))
    counts = np.diff(np.append(cut, len(starts)))
    first = starts[cut]
    padded = np.concatenate([np.zeros(width - 1, np.uint64), landmarks, np.zeros(width - 1, np.uint64)])
    chosen = np.sort(grams[_sliding(padded, width, least=False) == grams])
    twice = chosen[1:][chosen[1:] == chosen[:-1]]
    contents = PrimeHashes(part.data, exact=True).of(first, first + counts - 1 + length)
    return (keys[cut], contents, rows[cut], first - part.offsets[rows[cut]], counts,
            np.isin(keys[cut], twice))


def _describe(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("row").to_numpy()
            for part in text_slices(batch.column("text")):
                landmark, content, row, first, starts, again = _stretches(part, length)
                yield pa.RecordBatch.from_arrays([
                    pa.array(landmark.astype(np.uint64).view(np.int64)), pa.array(content.astype(np.uint64).view(np.int64)),
                    pa.array(ids[part.first + row]), pa.array(first.astype(np.int32)), pa.array(starts.astype(np.int32)),
                    pa.array(again.astype(bool))], ["landmark", "content", "row", "first", "starts", "again"])
    return run


def _cut_stretches(length: int):
    """Bytes of the wanted stretches, once for each shard cell that compares them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["landmark", "content", "starts", "blocks", "block", "other", "bytes"]
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch.column("text")[row].as_py().encode()
                found = []
                for x in batch.column("wanted")[row].as_py():
                    piece = text[x["first"] : x["first"] + x["starts"] - 1 + length]
                    block = x["content"] % x["blocks"]
                    found += [(x["landmark"], x["content"], x["starts"], x["blocks"], block, other, piece)
                              for other in range(x["blocks"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(zip(*found), [pa.int64()] * 2 + [pa.int32()] * 4 + [pa.binary()])], names)
    return run


def _shards(groups: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Whole cells gathered to shards; a cell of a landmark with several blocks is a shard of its own."""
    held, size = [], 0
    for group in groups:
        if group["blocks"][0].as_py() > 1:
            yield group
            continue
        held.append(group)
        size += group["bytes"].nbytes
        if size > SHARD_BYTES:
            yield pa.concat_tables(held)
            held, size = [], 0
    if held:
        yield pa.concat_tables(held)


def _mark_repeats(words: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Valid starts whose string begins at another valid start of the same shard."""
    order, rank = suffix_array(words)
    shared = common_prefixes(words, order, rank, length)
    group = np.cumsum(shared < length)
    members = np.bincount(group, weights=valid[order])
    repeated = np.zeros(len(words), dtype=bool)
    repeated[order] = members[group] > 1
    return repeated & valid


def _mark_across(words: np.ndarray, border: int, valid: np.ndarray, length: int) -> np.ndarray:
    """Valid starts on either side of ``border`` whose string also begins on the other side."""
    order, _ = suffix_array(words[:border])
    order = order[valid[order]]
    queries = np.flatnonzero(valid[border:]) + border
    low, high = found_in(words, order, queries, length)
    marked = np.zeros(len(words), dtype=bool)
    marked[queries] = low < high
    edges = np.bincount(low, minlength=len(order) + 1) - np.bincount(high, minlength=len(order) + 1)
    marked[order] = np.cumsum(edges)[:-1] > 0
    return marked


def _repeats(length: int):
    """Runs of starts inside each stretch whose strings occur again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(key_groups(batches, "cell")):
            blocks, others = shard["block"].to_numpy(), shard["other"].to_numpy()
            across = shard["blocks"][0].as_py() > 1 and bool((blocks != others).any())
            if across:
                shard = shard.take(pa.array(np.argsort(blocks, kind="stable")))
                blocks = np.sort(blocks)
            raws = shard["bytes"].to_pylist()
            starts = shard["starts"].to_numpy()
            pieces = np.concatenate([[0], np.cumsum([len(x) for x in raws])])
            words = byte_words(np.frombuffer(b"".join(raws), dtype=np.uint8))
            edge = np.zeros(len(words) + 1, dtype=np.int64)
            edge[pieces[:-1]] += 1
            edge[pieces[:-1] + starts] -= 1
            valid = np.cumsum(edge)[:-1] > 0
            if not across:
                marked = _mark_repeats(words, valid, length)
            elif blocks[0] == blocks[-1]:
                continue
            else:
                marked = _mark_across(words, int(pieces[np.searchsorted(blocks, blocks[-1])]), valid, length)
            steps = np.diff(np.concatenate([[0], marked, [0]]).astype(np.int8))
            begin, end = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
            piece = np.searchsorted(pieces, begin, side="right") - 1
            yield pa.RecordBatch.from_arrays([
                shard["landmark"].combine_chunks().take(pa.array(piece)), shard["content"].combine_chunks().take(pa.array(piece)),
                pa.array((begin - pieces[piece]).astype(np.int32)), pa.array((end - 1 - pieces[piece]).astype(np.int32))],
                ["landmark", "content", "low", "high"])
    return run


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Maximal runs covered by half-open spans."""
    spans = spans[np.argsort(spans[:, 0])]
    reach = np.maximum.accumulate(spans[:, 1])
    opens = np.append(True, spans[1:, 0] > reach[:-1])
    return np.stack([spans[opens, 0], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(spans) - 1)]], axis=1)


def _whole_characters(text: bytes, spans: np.ndarray) -> np.ndarray:
    """Spans without the characters that they cover in part."""
    data = np.frombuffer(text + b"a", dtype=np.uint8)
    inner = (data & 0xC0) == 0x80
    spans = spans.copy()
    for _ in range(3):
        spans[:, 0] += inner[spans[:, 0]]
        spans[:, 1] -= inner[spans[:, 1]]
    return spans[spans[:, 0] < spans[:, 1]]


def remove_repeats(docs: DataFrame, length: int = 400, whole_characters: bool = False, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that starts more than once in the corpus.

    Texts are taken as UTF-8 bytes and matches never cross texts.  All
    occurrences go, the first one too, and strings are judged on the input.
    Adds ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and
    ``kept`` (the remaining bytes, as binary); the text column is left out and
    all other columns stay, but for those of the new names.  With
    ``whole_characters`` a character is removed only if all its bytes are
    covered, so that ``kept`` is valid UTF-8.

    Equal strings share a landmark, the smallest hash of their grams.  Only
    stretches whose landmark occurs again are cut out, equal stretches once,
    and dealt to shards by landmark.  Each shard has a suffix array; the blocks
    of a frequent landmark are merged pairwise by binary search.

    Null and short texts lose nothing; a null text gives empty bytes.  Repeated
    rows count as further documents, so they repeat each other's strings.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept").withColumnRenamed(text_col, "text")
    docs = docs.withColumn("row", F.xxhash64(id_col, "text"))
    stretches = docs.select("row", "text").mapInArrow(
        _describe(length), "landmark long, content long, row long, first int, starts int, again boolean")
    shared = (stretches.groupBy("landmark").agg(F.count("*").alias("places"), F.max("again").alias("any_again"))
              .where("places > 1 or any_again").select("landmark"))
    found = materialize(stretches.join(shared, "landmark"))

    kinds = found.groupBy("landmark", "content").agg(
        F.count("*").alias("copies"), F.max("again").alias("again"), F.max("starts").alias("starts"),
        F.min(F.struct("row", "first")).alias("one"))
    sizes = kinds.groupBy("landmark").agg(F.count("*").alias("kinds"), F.max("again").alias("any_again"))
    wanted = (kinds.join(sizes.where("kinds > 1 or any_again"), "landmark")
              .select(F.col("one.row").alias("row"), F.struct(
                  "landmark", "content", F.col("one.first").alias("first"), "starts",
                  F.ceil(F.col("kinds") / BLOCK_STRETCHES).cast("int").alias("blocks")).alias("x"))
              .groupBy("row").agg(F.collect_list("x").alias("wanted")))
    repeats = (docs.select("row", "text").join(wanted, "row").mapInArrow(
        _cut_stretches(length), "landmark long, content long, starts int, blocks int, block int, other int, bytes binary")
        .withColumn("cell", F.when(F.col("blocks") == 1, F.col("landmark")).otherwise(
            F.xxhash64("landmark", F.least("block", "other"), F.greatest("block", "other"))))
        .repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(_repeats(length), "landmark long, content long, low int, high int"))
    whole = kinds.where("copies > 1").select("landmark", "content", F.lit(0).alias("low"), (F.col("starts") - 1).alias("high"))
    spans = (found.select("landmark", "content", "row", "first").join(repeats.union(whole), ["landmark", "content"])
             .groupBy("row").agg(F.collect_set(F.struct(
                 (F.col("first") + F.col("low")).alias("a"), (F.col("first") + F.col("high") + length).alias("b"))).alias("spans")))

    kept = [f for f in docs.schema if f.name not in ("text", "row")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                own = batch.slice(part.first, part.rows)
                counts, texts = [], []
                lists = own.column("spans")
                for i in range(part.rows):
                    text = part.data[part.offsets[i] : part.offsets[i + 1]].tobytes()
                    removed = np.zeros((0, 2), dtype=np.int64)
                    if lists[i].is_valid:
                        values = lists[i].values
                        removed = _merge_spans(np.stack([values.field(0).to_numpy(), values.field(1).to_numpy()], axis=1))
                        if whole_characters:
                            removed = _whole_characters(text, removed)
                    borders = [0, *removed.ravel().tolist(), len(text)]
                    texts.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                    counts.append((len(text), len(text) - len(texts[-1]), len(removed)))
                yield pa.RecordBatch.from_arrays(
                    [*(own.column(f.name) for f in kept), *(pa.array(c, pa.int64()) for c in zip(*counts)),
                     pa.array(texts, pa.binary())],
                    [*(f.name for f in kept), "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(spans, "row", "left").mapInArrow(cut, with_fields(
        kept, {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept": "binary"}))
