"""Sharding by a k-d tree over document metadata.

The whole collection is one cell at first. Each round cuts every cell that is still too
large across its widest metadata dimension, at the point that parts its bytes as its
leaves are parted, until every leaf holds about the target bytes. Neighbours in source,
language and length so end up in the same shard, and shards are equally large.

Only sizes and hashes move between machines, never texts. Cut points are weighted medians
found digit by digit: each digit takes one aggregate of at most 4,096 sums a cell.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwise.functions.ranking import seeded_rank
from stackwise.session import work_dir

#: Equal texts stay in one shard unless together they exceed this share of a shard.
MOST_OF_A_SHARD = 0.05
_PARTS = 64
_DIGIT_BITS = 12
_DIGITS = 5
_COORDINATE_BITS = 16
_TEXT_BITS = _DIGIT_BITS * _DIGITS - _COORDINATE_BITS - 6
_DIMENSIONS = ["source", "lang", "length"]


def _low_bits(value: Column, bits: int) -> Column:
    return value.bitwiseAND(F.lit((1 << bits) - 1))


def _cells(documents: DataFrame, limit: float) -> DataFrame:
    """Rows (text_hash, part, bytes, one coordinate per dimension, spread).

    The documents of one text share their coordinates. ``spread`` tells the parts of a text
    apart where its copies are too many for one shard.
    """
    parts = documents.groupBy("text_hash", "part").agg(
        F.sum("size").alias("bytes"), F.min("source").alias("source"), F.min("lang").alias("lang"), F.min("size").alias("length")
    )
    texts = parts.groupBy("text_hash").agg(
        F.sum("bytes").alias("_all"), *[F.min(c).alias(c) for c in _DIMENSIONS]
    )
    named = lambda c: F.coalesce(_low_bits(F.xxhash64(F.col(c).cast("string")), _COORDINATE_BITS), F.lit(0))
    length = F.least(F.log2(F.col("length") + 1) * 1024, F.lit((1 << _COORDINATE_BITS) - 1)).cast("bigint")
    return parts.select("text_hash", "part", "bytes").join(texts, "text_hash").select(
        "text_hash", "part", "bytes",
        named("source").alias("source"), named("lang").alias("lang"), length.alias("length"),
        F.when(F.col("_all") > limit, F.col("part")).otherwise(0).alias("spread"),
    )


def _order(dimension: Column) -> Column:
    """Place of a row along a dimension, unique to a text (or a part of an oversized one)."""
    coordinate = F.coalesce(*[F.when(dimension == c, F.col(c)) for c in _DIMENSIONS])
    text = _low_bits(F.col("text_hash"), _TEXT_BITS)
    return F.shiftleft(F.shiftleft(coordinate, _TEXT_BITS).bitwiseOR(text), 6).bitwiseOR(F.col("spread"))


def _cut_points(spark: SparkSession, cells: DataFrame, leaves: dict[int, int]) -> DataFrame:
    """(shard, dimension, cut, right): where each cell of over one leaf is cut, and its right half."""
    widths = cells.groupBy("shard").agg(
        F.sum("bytes").alias("bytes"), *[(F.max(c) - F.min(c)).alias(c) for c in _DIMENSIONS]
    )
    state = {}
    for r in widths.collect():
        n = leaves[r.shard]
        if n > 1:
            widest = max(_DIMENSIONS, key=lambda c: (r[c], c))
            state[r.shard] = {"dimension": widest, "wanted": r.bytes * (n // 2) / n, "prefix": 0, "right": r.shard + n // 2}
    for digit in reversed(range(_DIGITS)):
        shift = digit * _DIGIT_BITS
        known = spark.createDataFrame(
            [(k, s["dimension"], float(s["wanted"]), s["prefix"]) for k, s in state.items()],
            "shard int, dimension string, wanted double, prefix long",
        )
        sums = (
            cells.join(F.broadcast(known), "shard")
            .withColumn("place", F.shiftright(_order(F.col("dimension")), shift))
            .where(F.shiftright("place", _DIGIT_BITS) == F.col("prefix"))
            .groupBy("shard", "wanted", "place").agg(F.sum("bytes").alias("bytes"))
        )
        upto = F.sum("bytes").over(Window.partitionBy("shard").orderBy("place"))
        reached = sums.withColumn("upto", upto).where("upto >= wanted").groupBy("shard", "wanted").agg(
            F.min(F.struct("place", "upto", "bytes")).alias("at")
        )
        for r in reached.collect():
            before = r["at"].upto - r["at"].bytes
            state[r.shard].update(prefix=r["at"].place, wanted=r.wanted - before, whole=r["at"].bytes)
    for s in state.values():
        if s["wanted"] < s["whole"] / 2:
            s["prefix"] -= 1
    return spark.createDataFrame(
        [(k, s["dimension"], s["prefix"], s["right"]) for k, s in state.items()],
        "shard int, dimension string, cut long, right int",
    )


def shard_documents(documents: DataFrame, target_bytes: int | None = None, shards: int | None = None) -> DataFrame:
    """One row (doc_id, size, text_crc32, shard, slot) for each row of ``documents``.

    Give the bytes a shard should hold or the number of shards. ``size`` is the text's
    UTF-8 length plus one, so null and empty texts weigh 1; ``slot`` numbers a shard's rows
    from 0 without gaps. Equal texts share a shard unless they exceed MOST_OF_A_SHARD of
    it. Repeated rows are kept; an empty table gives no rows; columns other than doc_id,
    text, source and lang are ignored.
    """
    spark = documents.sparkSession
    work_dir(spark)
    text = F.coalesce("text", F.lit(""))
    rows = documents.select(
        "doc_id", "source", "lang",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
        _low_bits(F.xxhash64("doc_id"), 6).alias("part"),
    ).checkpoint()
    total = rows.agg(F.sum("size")).first()[0] or 0
    count = shards or max(1, math.ceil(total / target_bytes))
    cells = _cells(rows, MOST_OF_A_SHARD * total / count).withColumn("shard", F.lit(0)).checkpoint()
    leaves = {0: count}
    while total and max(leaves.values()) > 1:
        cuts = _cut_points(spark, cells, leaves)
        cells = cells.join(F.broadcast(cuts), "shard", "left").withColumn(
            "shard", F.when(_order(F.col("dimension")) > F.col("cut"), F.col("right")).otherwise(F.col("shard"))
        ).drop("dimension", "cut", "right").checkpoint()
        leaves = {k: n for s, c in leaves.items() for k, n in (((s, c // 2), (s + c // 2, c - c // 2)) if c > 1 else ((s, c),))}
    placed = rows.join(cells.select("text_hash", "part", "shard"), ["text_hash", "part"])
    hashed = placed.withColumn("_draw", _low_bits(F.xxhash64("doc_id", "text_hash"), 32))
    ranked = seeded_rank(hashed, ["shard"], "_draw", "doc_id", "slot", n_buckets=max(1, 2048 // count))
    return ranked.select("doc_id", "size", "text_crc32", "shard", (F.col("slot") - 1).alias("slot"))
