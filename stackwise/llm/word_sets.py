"""Texts as sets of hashed word shingles, and the prefixes by which similar sets meet."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from stackwise.llm.words import LOWER_ASCII, gram_hashes, mix, text_pieces

_SMALL_SET = 100
#: At most this many ranges of a set are named for each size class.
_NAMED_RANGES = 96
_OTHER = np.uint64(0xA0761D6478BD642F)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words, in the order of their hashes.

    A text of fewer words is one shingle; a text without words has none.
    """
    for piece in text_pieces(texts, LOWER_ASCII):
        words = piece.hashes()
        grams = gram_hashes(words, size)
        for a, b in zip(piece.first, piece.first[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield gram_hashes(words[a:b], max(b - a, 1))


def set_names(shingles: np.ndarray) -> tuple[int, int]:
    """Two independent 64-bit names of a set, equal for equal sets."""
    return tuple(int(x.sum(dtype=np.uint64).astype(np.int64)) for x in (mix(shingles), mix(shingles ^ _OTHER)))


@cache
def _bound(index: int, similarity: float) -> int:
    """The smallest size of a size class; the next but one starts beyond any partner's size."""
    if index == 0:
        return 1
    below = _bound(index - 1, similarity)
    return max(below + 1, math.ceil(1.17 * below / similarity))


def _sure_agreements(ranges: int) -> int:
    """How many named ranges agree at the least between similar sets.

    There are fewer differences than ranges. They fall into ranges by chance and leave about a third of
    them alone, empty ones not counted. The number asked for is so much lower that similar sets
    miss it with a chance below one in a hundred billion.
    """
    return max(1, int(0.32 * ranges - 2.7 * math.sqrt(ranges)))


def prefix_names(shingles: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """Names of the prefixes under which a set meets every set at least this similar, and how
    many of them any such set shares.

    Similar sets differ in at most k shingles, k following from their sizes. Cut the hashes
    into k + 1 ranges and let the global order begin with each range in turn: under one of
    these orders the two sets have the same prefix, namely all of their shingles in that
    range. Sets whose partners may lie in the next size class are named for both classes.

    A range without shingles tells little, and most sets have one. It is named for small sets
    only: in larger ones so many ranges agree that all of them being empty has a chance far
    below that of two hashes being equal. For the same reason large sets name only the first of
    their ranges: a third of these agree too, and many names more would say nothing new.
    """
    n = len(shingles)
    if not n:
        return np.zeros(0, dtype=np.int64), 1
    index = 0
    while _bound(index + 1, similarity) <= n:
        index += 1
    names, needed = [], []
    for c in (index, index + 1):
        if c > index and n < similarity * _bound(c, similarity):
            break
        largest = _bound(c + 1, similarity) - 1
        ranges = int(2 * largest * (1 - similarity) / (1 + similarity) + 1e-9) + 1
        if ranges == 1:
            continue
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
        named = min(ranges, _NAMED_RANGES)
        edges = (np.arange(named + 1, dtype=np.float64) * (2.0**64 / ranges)).clip(max=2.0**64 - 2048).astype(np.uint64)
        at = np.searchsorted(shingles, edges)
        if named == ranges:
            at[-1] = n
        place = np.arange(named, dtype=np.uint64) + np.uint64(c << 32)
        own = mix(total[at[1:]] - total[at[:-1]] + mix(place + np.uint64(1)))
        names.append(own if n < _SMALL_SET else own[at[1:] > at[:-1]])
        needed.append(_sure_agreements(named))
    return (np.concatenate(names).view(np.int64), min(needed)) if names else (np.zeros(0, dtype=np.int64), 1)
