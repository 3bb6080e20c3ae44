"""Byte-level BPE encoding and decoding with a published rank file."""

from __future__ import annotations

import base64
import functools
import re
from collections import ChainMap
from collections.abc import Callable, Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendspark.llm.text_columns import with_fields

#: How text is cut into pre-tokens; merges never cross their borders.  L, N and S stand for letters,
#: numbers and white space.
SPLIT_PATTERN = r" ?[L]++|'(?:[stmd]|re|ve|ll)| ?[N]++| ?[^SLN]++|[S]+(?![^S])|[S]+"
#: Pre-tokens that a worker remembers before it starts afresh.
REMEMBERED = 300_000
#: Bytes up to which pre-tokens are merged side by side, and characters of text encoded at once.
SHORT_BYTES, TEXT_CHARS = 256, 4_000_000


class RankBitmap:
    """A set of ranks that gives its smallest member by one find-first-set on each level.

    The lowest level has a bit for each rank; each level above marks the
    non-zero 64-bit words of the level below.
    """

    def __init__(self, ranks: int):
        self.levels: list[list[int]] = []
        while not self.levels or ranks > 1:
            ranks = (ranks + 63) // 64
            self.levels.append([0] * ranks)

    def add(self, rank: int) -> None:
        for words in self.levels:
            rank, bit = rank >> 6, rank & 63
            words[rank] |= 1 << bit

    def discard(self, rank: int) -> None:
        for words in self.levels:
            rank, bit = rank >> 6, rank & 63
            words[rank] &= ~(1 << bit)
            if words[rank]:
                break

    def first(self) -> int | None:
        rank = 0
        for words in reversed(self.levels):
            word = words[rank]
            if not word:
                return None
            rank = (rank << 6) | ((word & -word).bit_length() - 1)
        return rank


def _split_expressions() -> tuple[re.Pattern, regex.Pattern]:
    """The split pattern for texts of the first 256 code points, which ``re`` cuts fastest, and for all texts."""
    def spelled(classes: dict[str, str]) -> str:
        return re.sub(r"\[(\^?)([SLN]+)\]", lambda m: f"[{m[1]}{''.join(classes[c] for c in m[2])}]", SPLIT_PATTERN)

    named = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\p{White_Space}"}
    narrow = {k: "".join(f"\\x{c:02x}" for c in range(256) if regex.match(v, chr(c))) for k, v in named.items()}
    return re.compile(spelled(narrow)), regex.compile(spelled(named))


class Encoder:
    """Encodes and decodes with one rank file; remembers the ids of pre-tokens it has met."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.size = max(self.ranks.values()) + 1
        self.pieces = [b""] * self.size
        for token, rank in self.ranks.items():
            self.pieces[rank] = token
        self.narrow, self.wide = _split_expressions()
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)])
        pairs = sorted((self.ranks[token[:i]] << 32 | self.ranks[token[i:]], rank)
                       for token, rank in self.ranks.items() for i in range(1, len(token))
                       if token[:i] in self.ranks and token[i:] in self.ranks)
        self.pair_keys, self.pair_ranks = np.array([*pairs, (1 << 62, -1)]).T.copy()

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of neighbours would form, -1 for none."""
        keys = left << 32 | right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def merge_many(self, raws: list[bytes]) -> list[bytes]:
        """Packed ids of many short pre-tokens, merged side by side from one rank queue.

        Each step takes the smallest waiting rank and merges its leftmost
        position in every pre-token; further positions wait on, because a
        merge can form a pair of lower rank beside them.
        """
        sizes = np.fromiter(map(len, raws), dtype=np.int64, count=len(raws))
        ids = self.byte_ids[np.frombuffer(b"".join(raws), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(raws)), sizes)
        count = len(ids)
        after, before = np.arange(1, count + 2), np.arange(-1, count)
        last = np.cumsum(sizes) - 1
        after[last] = count  # position ``count`` stands for no neighbour
        before[0], before[last[:-1] + 1] = count, count
        ids, pair = np.append(ids, 0), np.full(count + 1, -1)
        inner = np.flatnonzero(after[:count] < count)
        pair[inner] = self._ranks_of(ids[inner], ids[inner + 1])
        alive = np.ones(count, dtype=bool)
        waiting, buckets = RankBitmap(self.size), {}

        def push(positions: np.ndarray) -> None:
            positions = positions[pair[positions] >= 0]
            if not len(positions):
                return
            ranks = pair[positions]
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(cuts[:-1], cuts[1:], ranks[cuts[:-1]].tolist()):
                if rank in buckets:
                    buckets[rank].append(positions[a:b])
                else:
                    buckets[rank] = [positions[a:b]]
                    waiting.add(rank)

        push(inner)
        while (rank := waiting.first()) is not None:
            bucket = buckets.pop(rank)
            waiting.discard(rank)
            at = bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))
            at = at[pair[at] == rank]  # others were merged with a neighbour meanwhile
            if len(at) > 1:
                first = np.append(True, owner[at[1:]] != owner[at[:-1]])
                if not first.all():
                    buckets[rank] = [at[~first]]
                    waiting.add(rank)
                    at = at[first]
            gone = after[at]
            end = after[gone]
            ids[at], after[at], before[end] = rank, end, at
            alive[gone], pair[gone], pair[at] = False, -1, -1
            right = at[end < count]
            left = before[at]
            left = left[left < count]
            changed = np.concatenate([left, right])
            if len(changed):
                pair[changed] = self._ranks_of(ids[changed], ids[after[changed]])
                push(changed)
        packed = ids[:count][alive].astype("<u4").tobytes()
        ends = (np.cumsum(np.bincount(owner[alive], minlength=len(raws))) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def merge_long(self, raw: bytes) -> bytes:
        """Packed ids of one long pre-token, in time that grows with its length alone."""
        size, rank_of = len(raw), self.ranks.get
        waiting, buckets = RankBitmap(self.size), {}
        after, before = list(range(1, size + 2)), list(range(-1, size))
        pair: list[int | None] = [None] * size

        def push(i: int, end: int) -> None:
            rank = pair[i] = rank_of(raw[i:end])
            if rank in buckets:
                heappush(buckets[rank], i)
            elif rank is not None:
                buckets[rank] = [i]
                waiting.add(rank)

        for i in range(size - 1):
            push(i, i + 2)
        while (rank := waiting.first()) is not None:
            i = heappop(buckets[rank])
            if not buckets[rank]:
                del buckets[rank]
                waiting.discard(rank)
            if pair[i] != rank:
                continue  # one of the two neighbours was merged meanwhile
            gone = after[i]
            end = after[i] = after[gone]
            pair[gone] = pair[i] = None
            if end < size:
                before[end] = i
                push(i, after[end])
            if before[i] >= 0:
                push(before[i], end)
        ids, i = [], 0
        while i < size:
            ids.append(self.ranks[raw[i : after[i]]])
            i = after[i]
        return np.array(ids, dtype="<u4").tobytes()

    def cut(self, text: str) -> list[str]:
        """Pre-tokens of a text in order; together they are the text."""
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self.wide.findall(text)
        return self.narrow.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Packed token ids of each text."""
        cut = [self.cut(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        fresh = list(set().union(*cut).difference(self.known))
        raws = [piece.encode() for piece in fresh]
        short = [i for i, raw in enumerate(raws) if len(raw) <= SHORT_BYTES]
        if short:
            self.known.update(zip([fresh[i] for i in short], self.merge_many([raws[i] for i in short])))
        long = {fresh[i]: self.merge_long(raw) for i, raw in enumerate(raws) if len(raw) > SHORT_BYTES}
        look = ChainMap(self.known, long).__getitem__ if long else self.known.__getitem__
        return [b"".join(map(look, pieces)) for pieces in cut]

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, memoryview(packed).cast("I")))


@functools.lru_cache(maxsize=2)
def _encoder(rank_file: bytes) -> Encoder:
    return Encoder(rank_file)


def read_rank_file(path: str) -> bytes:
    """A rank file (base64 token and rank per line); a few MB at most, sent to the workers with the code."""
    with open(path, "rb") as f:
        return f.read()


def _mapped(df: DataFrame, column: str, result: str, convert: Callable[[list], list]) -> DataFrame:
    """``df`` with a binary column worked out from another one, some megabytes of values at a time."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                done = sizes[start - 1] if start else 0
                stop = max(start + 1, int(np.searchsorted(sizes, done + TEXT_CHARS, side="right")))
                part = batch.slice(start, stop - start)
                values = convert(part.column(column).to_pylist())
                keep = {n: part.column(n) for n in part.schema.names if n != result}
                yield pa.RecordBatch.from_pydict(keep | {result: pa.array(values, pa.binary())})
                start = stop
    return df.mapInArrow(run, with_fields([f for f in df.schema if f.name != result], {result: "binary"}))


def encode_texts(docs: DataFrame, rank_file: bytes, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """Add the token ids of each text as packed little-endian unsigned 32-bit integers.

    Special tokens are not recognised: their strings are ordinary text.  A null
    or empty text has no tokens.  ``ids_col`` replaces a column of that name;
    all other columns stay.
    """
    return _mapped(docs, text_col, ids_col, lambda texts: _encoder(rank_file).encode([t or "" for t in texts]))


def decode_ids(encoded: DataFrame, rank_file: bytes, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for; null ids give null.

    The bytes are the encoded text exactly.  ``bytes_col`` replaces a column
    of that name; all other columns stay.
    """
    return _mapped(encoded, ids_col, bytes_col,
                   lambda rows: [None if ids is None else _encoder(rank_file).decode(ids) for ids in rows])


def token_digests(encoded: DataFrame, rank_file: bytes, id_col: str = "doc_id") -> DataFrame:
    """Number of tokens and digests of the ids and of the bytes they decode to, per encoded row."""
    return decode_ids(encoded.select(id_col, "ids"), rank_file).select(
        id_col, (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
