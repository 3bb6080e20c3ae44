"""Suffix arrays over numpy byte arrays, their common prefixes, and look-ups by binary search."""

from __future__ import annotations

import numpy as np


def byte_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as one big-endian number, zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, dtype=np.uint8)])
    words = np.zeros(len(data), dtype=np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + len(data)]
    return words


def _sorted_places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in sorted order, and the keys in that order.

    Keys with room for a place number are sorted together with it, which is
    several times as fast as an indirect sort.
    """
    place_bits = len(keys).bit_length()
    if bits + place_bits > 63:
        places = np.argsort(keys)
        return places, keys[places]
    packed = np.sort(keys << place_bits | np.arange(len(keys)))
    return packed & ((1 << place_bits) - 1), packed >> place_bits


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the suffixes and the rank of each position, by Larsson-Sadakane refinement.

    Suffixes are first sorted by five bytes.  Each pass then sorts only the
    groups that are still tied, by the rank of the suffix that follows the
    part already compared, which doubles that part.
    """
    size = len(words)
    bits = size.bit_length()
    left = np.minimum(np.arange(size, 0, -1), 5)  # an ended suffix comes before one that goes on with zero bytes
    order, keys = _sorted_places((words >> np.uint64(24)).astype(np.int64) << 3 | left, 43)
    rank = np.zeros(size + 1, dtype=np.int64)  # the empty suffix at the end comes first
    starts = np.append(True, keys[1:] != keys[:-1])[:size]
    rank[order] = np.maximum.accumulate(np.where(starts, np.arange(1, size + 1), 0))
    tied = np.flatnonzero(~(starts & np.append(starts[1:], True)))  # places in the order
    done = 5
    while len(tied):
        at = order[tied]
        inner, keys = _sorted_places(rank[at] << bits | rank[np.minimum(at + done, size)], 2 * bits)
        at = at[inner]
        order[tied] = at
        starts = np.append(True, keys[1:] != keys[:-1])
        rank[at] = np.maximum.accumulate(np.where(starts, tied + 1, 0))
        tied = tied[~(starts & np.append(starts[1:], True))]
        done *= 2
    return order, rank[:size] - 1


def _extend(words: np.ndarray, one: np.ndarray, two: np.ndarray, known: np.ndarray, limit: int) -> np.ndarray:
    """Common prefixes of suffix pairs that share ``known`` bytes already, up to ``limit`` or a little more."""
    size, shared = len(words), known.copy()
    open_ = np.flatnonzero(shared < limit)
    while len(open_):
        a, b = one[open_] + shared[open_], two[open_] + shared[open_]
        inside = (a < size) & (b < size)
        open_, a, b = open_[inside], a[inside], b[inside]
        differ = words[a] ^ words[b]
        same = differ == 0
        rest = differ[~same]
        equal_bytes = np.zeros(len(rest), dtype=np.int64)
        for shift in (56, 48, 40, 32, 24, 16, 8):
            equal_bytes += rest >> np.uint64(shift) == 0
        shared[open_[~same]] += equal_bytes
        open_ = open_[same]
        shared[open_] += 8
        open_ = open_[shared[open_] < limit]
    return np.minimum(shared, size - np.maximum(one, two))  # not past the end, where zeros are read


def common_prefixes(words: np.ndarray, order: np.ndarray, rank: np.ndarray, limit: int, lane: int = 32) -> np.ndarray:
    """Bytes that each suffix in the order shares with the one before it, counted up to ``limit``.

    Kasai's rule: the suffix one byte on shares at most one byte less, so only
    what lies beyond is compared.  The rule runs along many stretches of
    ``lane`` positions at once.
    """
    size = len(words)
    prefixes = np.zeros(size, dtype=np.int64)
    starts = np.arange(0, size, lane)
    known = np.zeros(len(starts), dtype=np.int64)
    for step in range(min(lane, size)):
        at = starts + step
        if at[-1] >= size:
            starts, at, known = starts[:-1], at[:-1], known[:-1]
        place = rank[at]
        known = np.where(place > 0, np.maximum(known - 1, 0), limit)  # the first suffix has none before it
        known = np.minimum(limit, _extend(words, at, order[place - 1], known, limit))
        known[place == 0] = 0
        prefixes[place] = known
    return prefixes


def found_in(words: np.ndarray, order: np.ndarray, queries: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """First and past-last place in ``order`` of suffixes that begin with the ``length`` bytes at each query position.

    ``order`` sorts some suffixes of the text; the queries are positions of
    the same text.  Both ends are found by binary search.
    """
    def search(after_equal: bool) -> np.ndarray:
        low, high = np.zeros(len(queries), dtype=np.int64), np.full(len(queries), len(order))
        while (open_ := np.flatnonzero(low < high)).size:
            middle = (low[open_] + high[open_]) // 2
            at, query = order[middle], queries[open_]
            shared = _extend(words, at, query, np.zeros(len(at), dtype=np.int64), length)
            equal = shared >= length
            a, b = np.minimum(at + shared, len(words) - 1), np.minimum(query + shared, len(words) - 1)
            smaller = np.where(at + shared >= len(words), True, words[a] < words[b])
            right = np.where(equal, after_equal, smaller)
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    return search(False), search(True)
