"""Word splitting and word hashing of whole text columns, one Arrow batch at a time.

Texts are handled as UTF-8 bytes. A batch is cut into pieces of whole texts so that the
work arrays stay small however many or long the texts are; only a single text longer
than a piece makes a larger one.

Word and n-gram hashes are 64 bits wide and depend on the words alone, so all tasks agree
on them. Two different n-grams share a hash with a chance of about 5e-20 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Lower-cases A-Z and leaves every other byte alone.
LOWER_ASCII = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
LETTERS_AND_DIGITS = bytes(
    b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in LOWER_ASCII
)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit numbers; one-to-one."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _odd_powers(n: int) -> np.ndarray:
    steps = np.full(n, 0x9E3779B97F4A7C15, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_CODES[_SPACE] = 0
_POWERS = _odd_powers(1 << 12)


@dataclass
class Words:
    """The words of consecutive texts.

    ``data`` holds the texts' bytes one after another, ``bounds`` where each text begins
    (and the last one ends). ``starts`` and ``ends`` are byte positions of the words,
    ``first`` is the number of the first word of each text, with the total at its end.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        begin = self.starts[0]
        spans = np.diff(np.append(self.starts, len(self.data)))
        place = np.arange(begin, len(self.data)) - np.repeat(self.starts, spans)
        longest = int((self.ends - self.starts).max())
        powers = _POWERS if longest < len(_POWERS) else _odd_powers(longest + 1)
        codes = _BYTE_CODES[self.data[begin:]]
        codes *= powers[np.minimum(place, len(powers) - 1)]
        return mix(np.add.reduceat(codes, self.starts - begin))


def split_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    """Find the words (runs of bytes other than ASCII white space) of each text."""
    gap = _SPACE[data]
    word = ~gap
    opens, closes = word.copy(), word.copy()
    opens[1:] &= gap[:-1]
    closes[:-1] &= gap[1:]
    filled = bounds[:-1] < bounds[1:]
    at = bounds[:-1][filled]
    opens[at] = word[at]
    at = bounds[1:][filled] - 1
    closes[at] = word[at]
    starts = np.flatnonzero(opens)
    return Words(data, bounds, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, bounds))


def text_pieces(texts: pa.Array, table: bytes | None = None) -> Iterator[Words]:
    """Split a text column into words, piece by piece; a null text counts as empty.

    ``table`` translates single bytes first (see LOWER_ASCII and LETTERS_AND_DIGITS).
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offsets, values = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = memoryview(values) if values is not None else memoryview(b"")
    at = 0
    while at < len(texts):
        to = int(np.searchsorted(bounds, bounds[at] + PIECE_BYTES, side="right")) - 1
        to = min(max(to, at + 1), len(texts))
        piece = bytes(raw[bounds[at] : bounds[to]])
        if table:
            piece = piece.translate(table)
        yield split_words(np.frombuffer(piece, dtype=np.uint8), bounds[at : to + 1] - bounds[at])
        at = to


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` consecutive word hashes, by its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total *= np.uint64(0xD6E8FEB86659FD93)
        total += words[k : k + n]
    return mix(total)
