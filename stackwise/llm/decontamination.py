"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items meet where they share a run of ``seed_words`` words. Each
pair that meets is tiled: the longest common passage is marked first, then the longest
among what is still unmarked, and so on, so passages may come in any order. The share
of an item's words that tiles cover decides whether the document leaks the item.

Words are letters and digits in lower case, so case, punctuation and line breaks do not
hide a leak.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from stackwise.llm.words import LETTERS_AND_DIGITS, gram_hashes, text_pieces

SEED_WORDS = 5
MIN_COVERAGE = 0.5
BLOCK_WORDS = 2_000_000

LEAKS = ArrayType(StructType([
    StructField("item_id", LongType()),
    StructField("coverage", DoubleType()),
    StructField("longest_tile", LongType()),
]))
_LEAKS_ARROW = pa.list_(pa.struct([
    ("item_id", pa.int64()), ("coverage", pa.float64()), ("longest_tile", pa.int64()),
]))


def _normal_words(texts: pa.Array):
    return text_pieces(pc.utf8_lower(texts.cast(pa.large_string())), LETTERS_AND_DIGITS)


@dataclass
class TestBlock:
    """Benchmark items as word hashes, with their seeds in sorted order."""

    item_ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    seeds: np.ndarray
    seed_at: np.ndarray


def _test_block(rows: list[tuple[int, str]], seed_words: int) -> TestBlock:
    hashes, counts = [], []
    for w in _normal_words(pa.array([text for _, text in rows], pa.string())):
        hashes.append(w.hashes())
        counts.append(w.counts)
    words = np.concatenate(hashes)
    first = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    seeds = gram_hashes(words, seed_words)
    item = np.repeat(np.arange(len(rows)), np.diff(first))
    at = np.flatnonzero(item[: len(seeds)] == item[seed_words - 1 :][: len(seeds)])
    at = at[np.argsort(seeds[at], kind="stable")]
    return TestBlock(np.array([i for i, _ in rows], dtype=np.int64), words, first, seeds[at], at)


def _test_blocks(benchmark: DataFrame, seed_words: int, block_words: int) -> Iterator[TestBlock]:
    """The benchmark in blocks of about ``block_words`` words, read one after another."""
    rows, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        rows.append((row.item_id, row.text))
        size += len(row.text) // 4 + 1
        if size >= block_words:
            yield _test_block(rows, seed_words)
            rows, size = [], 0
    if rows:
        yield _test_block(rows, seed_words)


def tile(in_test: np.ndarray, in_doc: np.ndarray, seed_words: int) -> list[tuple[int, int, int]]:
    """Greedy tiles (test start, document start, length) from the places where seeds match.

    ``in_test`` and ``in_doc`` are the seeds' first words on either side. Seeds that follow
    one another on both sides make up one common passage. Of passages of equal length the
    one earliest in the test, then in the document, is marked first.
    """
    order = np.lexsort((in_test, in_doc - in_test))
    t, d = in_test[order], in_doc[order]
    breaks = np.flatnonzero((np.diff(t) != 1) | (np.diff(d) != 1)) + 1
    begins, stops = np.append(0, breaks), np.append(breaks, len(t))
    queue = [
        (-int(b - a + seed_words - 1), int(t[a]), int(d[a])) for a, b in zip(begins, stops)
    ]
    heapq.heapify(queue)
    marked_test: set[int] = set()
    marked_doc: set[int] = set()
    tiles = []
    while queue:
        length, i, j = heapq.heappop(queue)
        free = [i + k not in marked_test and j + k not in marked_doc for k in range(-length)]
        if all(free):
            tiles.append((i, j, -length))
            marked_test.update(range(i, i - length))
            marked_doc.update(range(j, j - length))
            continue
        run = 0
        for k, is_free in enumerate([*free, False]):
            if is_free:
                run += 1
                continue
            if run >= seed_words:
                heapq.heappush(queue, (-run, i + k - run, j + k - run))
            run = 0
    return tiles


def _document_leaks(at: np.ndarray, grams: np.ndarray, block: TestBlock, seed_words: int, min_coverage: float) -> list[dict]:
    """Tile one document, whose seeds at ``at`` occur in the block, against each item it meets."""
    lo = np.searchsorted(block.seeds, grams, side="left")
    many = np.searchsorted(block.seeds, grams, side="right") - lo
    in_doc = np.repeat(at, many)
    within = np.arange(len(in_doc)) - np.repeat(np.cumsum(many) - many, many)
    in_test = block.seed_at[np.repeat(lo, many) + within]
    item = np.searchsorted(block.first, in_test, side="right") - 1
    leaks = []
    for k in np.unique(item):
        own = item == k
        n_words = block.first[k + 1] - block.first[k]
        places = np.unique(in_test[own])
        reach = np.minimum(np.diff(np.append(places, places[-1] + seed_words)), seed_words).sum()
        if reach < min_coverage * n_words:
            continue
        tiles = tile(in_test[own], in_doc[own], seed_words)
        covered = sum(length for _, _, length in tiles) / n_words
        if covered >= min_coverage:
            leaks.append({
                "item_id": int(block.item_ids[k]),
                "coverage": float(covered),
                "longest_tile": max(length for _, _, length in tiles),
            })
    return leaks


def _leaks_in(block, seed_words: int, min_coverage: float):
    """A column function giving each text's leaked items of one broadcast block."""

    @F.arrow_udf(LEAKS)
    def leaks(texts: pa.Array) -> pa.Array:
        test, out = block.value, []
        for piece in _normal_words(texts):
            grams = gram_hashes(piece.hashes(), seed_words)
            slot = np.minimum(np.searchsorted(test.seeds, grams), max(len(test.seeds) - 1, 0))
            hits = np.flatnonzero(test.seeds[slot] == grams) if len(test.seeds) else np.zeros(0, int)
            found: list[list[dict]] = [[] for _ in piece.counts]
            doc = np.searchsorted(piece.first, hits, side="right") - 1
            inside = hits + seed_words <= piece.first[doc + 1] if len(hits) else hits > 0
            hits, doc = hits[inside], doc[inside]
            for k in np.unique(doc):
                at = hits[doc == k]
                found[k] = _document_leaks(at, grams[at], test, seed_words, min_coverage)
            out.extend(found)
        return pa.array(out, _LEAKS_ARROW)

    return leaks


def leak_columns(
    benchmark: DataFrame,
    text: str = "text",
    seed_words: int = SEED_WORDS,
    min_coverage: float = MIN_COVERAGE,
    block_words: int = BLOCK_WORDS,
) -> list[Column]:
    """One array column of leaked items per block of the benchmark.

    Blocks hold about ``block_words`` words, which bounds what is broadcast; a larger
    benchmark makes more blocks, each read against all documents.
    """
    spark = benchmark.sparkSession
    return [
        _leaks_in(spark.sparkContext.broadcast(b), seed_words, min_coverage)(F.col(text))
        for b in _test_blocks(benchmark, seed_words, block_words)
    ]


def find_leaks(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """(doc_id, item_id, coverage, longest_tile) for each benchmark item a document leaks.

    Null and empty texts leak nothing, and items of fewer than ``seed_words`` words are
    too short to be told from chance. Repeated documents or items each get their rows.
    An empty table gives no rows. Other columns of either table are ignored.
    """
    docs = documents.select("doc_id", "text")
    columns = leak_columns(benchmark, **settings)
    found = F.concat(*columns) if columns else F.array().cast(LEAKS)
    return docs.select("doc_id", F.inline(found))


def drop_leaking(documents: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents, with all their columns, that leak no benchmark item."""
    kept = documents
    for column in leak_columns(benchmark, **settings):
        kept = kept.where(F.size(column) == 0)
    return kept
