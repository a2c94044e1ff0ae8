"""Stretches of text that repeat one phrase over and over, and texts without those repeats.

A run is a stretch of words with smallest period q that no neighbouring word prolongs. Runs are
found as maximal pairs: two places whose following words agree for L words and whose words
before differ. If the places lie q apart and q is small against L, the pair is exactly the run
of q + L words, with no need to extend anything. An LCP-interval tree, built bottom-up from
the suffix array, lists those pairs: every node joins the places of its children, each with the
class of its left word, and pairs up places of different classes.

Most text takes no part in it. A run needs a stretch of places whose next five words come
again soon, so only such stretches enter the suffix array.
"""

from __future__ import annotations

from bisect import bisect, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from stackwise.llm.words import Words, gram_hashes, mix, text_pieces

#: A run has at least this many periods and this many words.
REPEATS = 4
SHORTEST = 6
_SEED = SHORTEST - 1

RUN = StructType().add("start", LongType()).add("length", LongType()).add("period", LongType())
_RESULT = StructType().add("n_words", LongType()).add("runs", ArrayType(RUN)).add("collapsed", StringType())


def _stretches(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first place of each unbroken stretch of true flags, and the place after its last."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.view(np.int8), [0]])))
    return edges[::2], edges[1::2]


def _regions(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs can lie: stretches of words (from, to) that hold every run as a whole.

    Within a run of period q, all places but the last q + 4 see their next five words again
    at most q words later, and these are at least 3q - 4 places in a row.
    """
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    seeds = gram_hashes(words, _SEED)
    n = len(seeds)
    whole = text[:n] == text[_SEED - 1 :] if n else np.zeros(0, dtype=bool)
    at = np.flatnonzero(whole)
    keys = mix(seeds[at] + mix(text[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    again = keys[order[1:]] == keys[order[:-1]]
    gap = np.full(n + 1, len(words) + 1, dtype=np.int64)
    gap[at[order[:-1][again]]] = (at[order[1:]] - at[order[:-1]])[again]
    live = gap <= len(words)
    while True:
        starts, ends = _stretches(live)
        reach = np.zeros(n + 1, dtype=np.int64)
        reach[live] = np.repeat((ends - starts + _SEED - 1) // (REPEATS - 1), ends - starts)
        kept = live & (gap <= reach)
        if kept.sum() == live.sum():
            break
        live = kept
    ends = np.minimum(ends + _SEED + reach[starts], first[text[starts] + 1]) if len(starts) else ends
    apart = np.ones(len(starts), dtype=bool)
    apart[1:] = starts[1:] >= np.maximum.accumulate(ends)[:-1]
    joined = np.maximum.accumulate(ends)[np.append(np.flatnonzero(apart)[1:] - 1, len(ends) - 1)] if len(ends) else ends
    return starts[apart], joined


def _suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffix array, and how many words each suffix shares with the one before it, by prefix doubling."""
    n = len(codes)
    ranks = [np.unique(codes, return_inverse=True)[1].astype(np.int64)]
    step = 1
    while ranks[-1].max() < n - 1:
        key = ranks[-1] * (n + 1)
        key[: max(n - step, 0)] += ranks[-1][step:] + 1
        ranks.append(np.unique(key, return_inverse=True)[1].astype(np.int64))
        step *= 2
    order = np.argsort(ranks[-1])
    shared = np.zeros(n, dtype=np.int64)
    a, b = order[:-1].copy(), order[1:].copy()
    for k in range(len(ranks) - 1, -1, -1):
        inside = (a < n) & (b < n)
        same = np.zeros(n - 1, dtype=bool)
        same[inside] = ranks[k][a[inside]] == ranks[k][b[inside]]
        shared[1:][same] += 1 << k
        a[same] += 1 << k
        b[same] += 1 << k
    return order, shared


def _pairs(order: list[int], shared: list[int], left: list[int]) -> Iterator[tuple[int, int, int]]:
    """(start, length, distance) of maximal pairs that are runs, from the LCP-interval tree.

    Of the places that a node joins, only neighbours in the text can lie a smallest period
    apart. They are pairs if their left words are of different classes.
    """
    nodes: list[tuple[list[int], int]] = []

    def joined(big: list[int], small: list[int], length: int) -> list[int]:
        if len(big) < len(small):
            big, small = small, big
        furthest = length // (REPEATS - 1)
        for p in small:
            k = bisect(big, p)
            for i, j in ((big[k - 1], p) if k else (0, n), (p, big[k]) if k < len(big) else (0, n)):
                if j - i <= furthest and left[i] != left[j]:
                    found.append((i, j - i + length, j - i))
        if len(small) == 1:
            insort(big, small[0])
        else:
            big.extend(small)
            big.sort()
        return big

    n, found = 2 * len(left), []
    for place, length in zip([*order, 0], [*shared, 0]):
        while len(nodes) > 1 and nodes[-1][1] > length:
            upper, depth = nodes.pop()
            lower, below = nodes.pop()
            nodes.append((joined(lower, upper, depth), below))
        if length < _SEED:
            nodes.clear()
        nodes.append(([place], length))
        if found:
            yield from found
            found.clear()


def _runs(piece: Words) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of every run in a piece of consecutive texts, by start."""
    words = piece.hashes()
    starts, ends = _regions(words, piece.first)
    if not len(starts):
        return
    # Regions follow each other with a word of their own in between.
    sizes = ends - starts + 1
    offsets = np.cumsum(sizes) - sizes
    place = np.arange(sizes.sum()) - np.repeat(offsets - starts, sizes)
    names = np.unique(words, return_inverse=True)[1].astype(np.int64)
    codes = names[np.minimum(place, len(words) - 1)]
    codes[offsets + sizes - 1] = -1 - np.arange(len(sizes))
    left = names[place - 1]
    left[offsets[np.isin(starts, piece.first)]] = -1
    order, shared = _suffixes(codes)
    smallest: dict[tuple[int, int], int] = {}
    for start, length, period in _pairs(order.tolist(), shared.tolist(), left.tolist()):
        if length >= SHORTEST:
            key = int(place[start]), length
            smallest[key] = min(period, smallest.get(key, period))
    yield from sorted((start, length, period) for (start, length), period in smallest.items())


def _collapsed(piece: Words, k: int, runs: list[dict]) -> bytes:
    """Text k of a piece, its words joined by single spaces, without each run's later periods."""
    text = piece.data[piece.bounds[k] : piece.bounds[k + 1]].tobytes()
    words = text.split()
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for run in runs:
            kept[run["start"] + run["period"] : run["start"] + run["length"]] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def _found() -> Column:
    @F.arrow_udf(_RESULT)
    def found(texts: pa.Array) -> pa.Array:
        counts, listed, collapsed = [], [], []
        for piece in text_pieces(texts):
            counts.extend(piece.counts.tolist())
            own: list[list[dict]] = [[] for _ in piece.counts]
            for start, length, period in _runs(piece):
                k = int(np.searchsorted(piece.first, start, side="right")) - 1
                own[k].append({"start": start - int(piece.first[k]), "length": length, "period": period})
            listed.extend(own)
            collapsed.extend(_collapsed(piece, k, runs) for k, runs in enumerate(own))
        run = pa.struct([(name, pa.int64()) for name in RUN.names])
        columns = [pa.array(counts, pa.int64()), pa.array(listed, pa.list_(run)), pa.array(collapsed, pa.binary()).cast(pa.string())]
        return pa.StructArray.from_arrays(columns, names=_RESULT.names)

    return found("text")


def find_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``documents``.

    ``runs`` lists start, length and period of each run of at least 4 periods and 6 words,
    by start, then period, counted in words from 0. ``collapsed`` is the text with each run
    cut down to its first period and its words joined by single spaces. A null text counts as empty and
    gives no runs and an empty string. Runs may overlap. Repeated rows are each returned and
    other columns are ignored. Each text is handled alone, so nothing is shuffled.
    """
    return documents.select("doc_id", _found().alias("r")).select("doc_id", "r.*")


def run_digests(found: DataFrame) -> DataFrame:
    """The result of ``find_runs`` as digests: the number of runs, the longest one (of equal ones
    the first, then the one of the smaller period), and checksums of the list and of the text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("_longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_longest.before")).alias("start"),
        F.col("_longest.length").alias("length"),
        (-F.col("_longest.shorter")).alias("period"),
        F.floor(1000 * F.col("_longest.length") / -F.col("_longest.shorter")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
