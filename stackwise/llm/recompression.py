"""Naming text by recompression, so that equal passages get equal symbols.

Each round gives a new name to pairs of neighbouring symbols. A hash puts every symbol on
the left or on the right side, and a left symbol followed by a right one becomes one
symbol, named after both. Names follow from content alone, so every machine uses the same
ones. Two equal symbols are never on different sides: a run of one word keeps its words.

After two rounds a symbol has one to four words, and whether one begins at a word depends
only on the two words before it, the word itself and the next. Inside equal passages symbols
therefore begin at the same words, save at the very edges.
"""

from __future__ import annotations

import numpy as np

from stackwise.llm.words import Words, gram_hashes, mix

ROUNDS = 2
#: Words before and after a place that decide whether a symbol begins there.
BEFORE, AFTER = 2, 1
LONGEST_SYMBOL = 4


def symbol_starts(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The word positions at which the symbols of consecutive texts begin."""
    at, names = np.arange(len(words)), words
    opens = np.zeros(len(words) + 1, dtype=bool)
    opens[first] = True
    for k in range(ROUNDS):
        if len(at) < 2:
            break
        right = mix(names + np.uint64(k + 1)) >> np.uint64(63) == 1
        joins = np.flatnonzero(~right[:-1] & right[1:] & ~opens[at[1:]])
        names = names.copy()
        names[joins] = mix(names[joins] * np.uint64(0x9E3779B97F4A7C15) + names[joins + 1])
        kept = np.ones(len(at), dtype=bool)
        kept[joins + 1] = False
        at, names = at[kept], names[kept]
    return at


def anchors(piece: Words, words: np.ndarray, passage: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(positions, keys, reach): places chosen so that equal passages share one.

    Among the symbols beginning in each few words, the one whose next words have the
    smallest hash is an anchor, and that hash is its key. Every two equal runs of ``passage``
    words then hold an anchor with the same key at the same place, at least BEFORE and at
    most ``reach`` words from their start.
    """
    span = max(LONGEST_SYMBOL, (passage - BEFORE) // 2 + 1)
    size = passage - BEFORE - span + 1
    reach = BEFORE + span - 1
    grams = gram_hashes(words, size)
    starts = symbol_starts(words, piece.first)
    doc = np.repeat(np.arange(len(piece.counts)), piece.counts)
    starts = starts[starts + size <= len(words)]
    starts = starts[doc[starts] == doc[starts + size - 1]]
    none = np.iinfo(np.uint64).max
    rank = np.full(len(words), none, dtype=np.uint64)
    rank[starts] = grams[starts]
    windows = len(words) - span + 1
    if windows <= 0:
        return np.zeros(0, int), np.zeros(0, np.uint64), reach
    least = rank[:windows].copy()
    for k in range(1, span):
        np.minimum(least, rank[k : k + windows], out=least)
    least[doc[:windows] != doc[span - 1 :]] = 0
    chosen = np.zeros(len(words), dtype=bool)
    for k in range(span):
        chosen[k : k + windows] |= rank[k : k + windows] == least
    at = np.flatnonzero(chosen & (rank != none) & (piece.counts[doc] >= passage))
    return at, rank[at], reach
