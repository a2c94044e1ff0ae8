"""Exact top-k search by inner product: branch and bound over a columnar layout.

Candidates lie in vertical layout, one row of numbers for each dimension. Scores build up
one block of dimensions at a time. After each block, a query's candidates are compacted:
one is dropped once its score so far, plus the most its remaining dimensions could add
(the product of both remaining lengths), falls short of the k-th best score already sure.
The dimensions of greatest spread come first, as they part candidates soonest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSION_BLOCK = 16
#: Queries are read and broadcast in blocks of this many.
QUERY_BLOCK = 4096
_CANDIDATES = 4096
#: Most query-candidate scores held at once.
_SCORES = 1 << 19

RESULT = "query_id long, vec_id long, score long"


def whole_numbers(vector: Column, scale: float) -> Column:
    """Each component times ``scale``, rounded down; null if the vector or a component is null or not finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = vector.isNotNull() & F.forall(vector, finite)
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(vectors: pa.Array) -> np.ndarray:
    width = len(vectors[0]) if len(vectors) else 0
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), width)


def _rest_lengths(columns: np.ndarray, block: int) -> list[np.ndarray]:
    """For each block of dimensions, the length of what comes after it."""
    squares = np.add.reduceat(columns**2, np.arange(0, len(columns), block), axis=0)
    after = np.cumsum(squares[::-1], axis=0)[::-1]
    return [np.sqrt(x) * (1 + 1e-9) for x in [*after[1:], np.zeros_like(after[0])]]


class _Best:
    """Each query's k best candidates so far: score down, then id up."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        s, i = np.append(self.scores[query], scores), np.append(self.ids[query], ids)
        top = np.lexsort((i, -s))[: self.k]
        self.scores[query], self.ids[query] = s[top], i[top]


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: _Best, block: int = DIMENSION_BLOCK
) -> None:
    """Add the best of ``vectors`` to ``best`` for each query; a query's own id is no candidate."""
    order = np.argsort(-vectors.var(axis=0), kind="stable")
    columns, asked = np.ascontiguousarray(vectors.T[order]), queries[:, order]
    rest = _rest_lengths(columns, block)
    asked_rest = _rest_lengths(asked.T, block)
    first = asked[:, :block] @ columns[:block]
    for q in range(len(asked)):
        alive = np.flatnonzero(ids != query_ids[q])
        scores = first[q, alive]
        for n, at in enumerate(range(block, columns.shape[0] + block, block)):
            reach = asked_rest[n][q] * rest[n][alive]
            sure = best.scores[q, -1]
            if len(alive) > best.k:
                sure = max(sure, np.partition(scores - reach, -best.k)[-best.k])
            kept = scores + reach + 1e-6 * np.abs(reach) >= sure
            alive, scores = alive[kept], scores[kept]
            if at < columns.shape[0]:
                scores = scores + asked[q, at : at + block] @ columns[at : at + block, alive]
        best.add(q, scores, ids[alive])


def _search(block, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        best = _Best(len(query_ids), k)
        step = max(1, _SCORES // _CANDIDATES)
        for batch in batches:
            for at in range(0, batch.num_rows, _CANDIDATES):
                part = batch.slice(at, _CANDIDATES)
                vectors, ids = _matrix(part["numbers"]), part["vec_id"].to_numpy()
                for q in range(0, len(query_ids), step):
                    own = slice(q, q + step)
                    view = _Best(0, k)
                    view.scores, view.ids = best.scores[own], best.ids[own]
                    search_block(queries[own], query_ids[own], vectors, ids, view)
        q, place = np.nonzero(np.isfinite(best.scores))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids[q]), pa.array(best.ids[q, place]), pa.array(best.scores[q, place].astype(np.int64))],
            names=["query_id", "vec_id", "score"],
        )

    return search


def _query_blocks(queries: DataFrame, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(width, ids, vectors) of the queries, read one block after another."""
    waiting: dict[int, list] = {}
    for row in queries.toLocalIterator():
        rows = waiting.setdefault(len(row.numbers), [])
        rows.append(row)
        if len(rows) == size:
            yield len(row.numbers), *_arrays(waiting.pop(len(row.numbers)))
    for width, rows in waiting.items():
        yield width, *_arrays(rows)


def _arrays(rows: list) -> tuple[np.ndarray, np.ndarray]:
    return np.array([r.vec_id for r in rows], dtype=np.int64), np.array([r.numbers for r in rows], dtype=np.float64)


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0, query_block: int = QUERY_BLOCK
) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's ``k`` highest inner products among all vectors.

    ``vectors`` has (vec_id, embedding); components count as whole numbers after scaling, so
    scores are exact. Ties go to the smaller id and a query never finds its own id.
    Vectors that are null or hold null or non-finite components take no part; vectors meet
    only vectors of their own length, and empty ones none. Repeated rows can be found
    repeatedly. Without queries the result is empty.
    """
    rows = vectors.select("vec_id", is_query.alias("asks"), whole_numbers(F.col("embedding"), scale).alias("numbers")).where(
        "numbers is not null and size(numbers) > 0"
    )
    spark = vectors.sparkSession
    found = spark.createDataFrame([], RESULT)
    for width, ids, numbers in _query_blocks(rows.where("asks").select("vec_id", "numbers"), query_block):
        block = spark.sparkContext.broadcast((ids, numbers))
        candidates = rows.where(F.size("numbers") == width).select("vec_id", "numbers")
        found = found.unionByName(candidates.mapInArrow(_search(block, k), RESULT))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
