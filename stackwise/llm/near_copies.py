"""Near-copy groups from an LSH forest.

Every distinct set of word shingles has a signature of minimum hashes, which is read in several
orders, each beginning at another place. Sorted by such an order, sets lie beside those with which they
share the longest prefix. Sets whose first four values agree form a region of an order; a
similar pair shares 13 of the 32 orders' regions on average, and none with a chance below one in ten million.

Regions are searched only as far as they need it. First, neighbours in a few of the orders
are compared, the deepest matches there are. They settle most regions: all of their sets
belong together. Regions that still hold several groups are searched in all orders, again by
neighbours, until these give no new links. What is open then is compared down to the four shared
values, each group with the others. Every link is confirmed on the full sets.

Most sets have a region to themselves in every order. They are left out from the start, so that
all later steps handle only sets with company, in the orders where they have it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from stackwise.llm.components import connected_components
from stackwise.llm.word_sets import set_names, shingle_sets
from stackwise.llm.words import mix
from stackwise.session import checkpointed, work_dir

ORDERS = 32
DEPTH = 4
#: Orders whose neighbours are compared first.
FIRST = 4

_FACTORS = mix(np.arange(1, ORDERS * DEPTH + 1, dtype=np.uint64)) | np.uint64(1)
_BLOCK = 1 << 12
#: Of 128 bits, one for each value, similar sets differ in 13 on average; more than this are
#: over six standard deviations away.
_BITS_APART = 34

_LONGS = ArrayType(LongType())
_ENTRY = (
    StructType().add("n", LongType()).add("a", LongType()).add("b", LongType())
    .add("labels", _LONGS).add("bits", _LONGS)
)
_SAME = ["n", "a", "b"]


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A set's labels, each of four 16-bit values, and one bit more of every value."""
    least = np.full(len(_FACTORS), ~np.uint64(0))
    for k in range(0, len(shingles), _BLOCK):
        np.minimum(least, (shingles[k : k + _BLOCK, None] * _FACTORS).min(axis=0), out=least)
    values = mix(least)
    labels = np.ascontiguousarray(values.astype(np.uint16)).view(np.int64)
    return labels, np.packbits((values >> np.uint64(63)).astype(bool)).view(np.int64)


def _entry(shingle_words: int) -> Column:
    @F.arrow_udf(_ENTRY)
    def entry(texts: pa.Array) -> pa.Array:
        n, a, b, labels, bits = [], [], [], [], []
        for shingles in shingle_sets(texts, shingle_words):
            names = set_names(shingles)
            own = signature(shingles)
            for column, value in zip((n, a, b, labels, bits), (len(shingles), *names, *own)):
                column.append(value)
        longs = pa.list_(pa.int64())
        columns = [pa.array(c, t) for c, t in zip((n, a, b, labels, bits), (pa.int64(),) * 3 + (longs,) * 2)]
        return pa.StructArray.from_arrays(columns, names=_ENTRY.names)

    return entry("text")


def _shingles(shingle_words: int) -> Column:
    @F.arrow_udf(_LONGS)
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.view(np.int64) for s in shingle_sets(texts, shingle_words)], pa.list_(pa.int64()))

    return shingles("text")


def _in_orders(sets: DataFrame, orders: Iterable[int]) -> DataFrame:
    """Each set once for each order, with the label that says its region and the one after that."""
    label = lambda k: F.element_at("labels", k % ORDERS + 1)
    places = [F.struct(F.lit(k).alias("order"), label(k).alias("region"), label(k + 1).alias("deeper")) for k in orders]
    others = [c for c in sets.columns if c != "labels"]
    return sets.select(*others, F.inline(F.array(*places)))


def _with_company(sets: DataFrame) -> DataFrame:
    """The sets that share a region with another one, and in which orders: bit k of ``shared`` stands for order k."""
    region = Window.partitionBy("order", "region")
    places = _in_orders(sets.select("id", "labels"), range(ORDERS)).select("id", "order", "region")
    met = places.withColumns({"lo": F.min("id").over(region), "hi": F.max("id").over(region)}).where("lo < hi")
    return sets.join(met.groupBy("id").agg(F.bit_or(F.expr("shiftleft(1L, order)")).alias("shared")), "id")


def _in_shared_orders(sets: DataFrame, orders: Iterable[int]) -> DataFrame:
    """As ``_in_orders``, only where a set has company."""
    return _in_orders(sets, orders).where("shiftright(shared, order) & 1 = 1").drop("shared")


def _neighbours(rows: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of different groups that lie side by side in an order, within one region."""

    def pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            columns = [batch.column(c).to_numpy() for c in ("order", "region", "component", "id", "n")]
            if last:
                columns = [np.append(x, y) for x, y in zip(last, columns)]
            order, region, component, ids, n = columns
            near = (order[1:] == order[:-1]) & (region[1:] == region[:-1]) & (component[1:] != component[:-1])
            near &= np.minimum(n[1:], n[:-1]) >= similarity * np.maximum(n[1:], n[:-1]) - 1e-6
            x, y = ids[:-1][near], ids[1:][near]
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y))], names=["a", "b"])
            if len(ids):
                last = [x[-1:] for x in columns]

    key = ["order", "region", "deeper", "id"]
    rows = rows.select(*key, "component", "n")
    return rows.repartitionByRange(*key).sortWithinPartitions(*key).mapInArrow(pairs, "a long, b long").distinct()


def _open_regions(sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The sets of all regions that hold several groups, with the largest group of the region as ``main``."""
    grouped = sets.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).transform(checkpointed)
    place = ["order", "region"]
    sizes = _in_shared_orders(grouped.select("component", "labels", "shared"), range(ORDERS)).groupBy(*place, "component").count()
    mixed = sizes.groupBy(*place).agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("groups"))
    # Only the list of regions is kept. Their sets, up to 32 times as many rows, are made again where they are read.
    return _in_shared_orders(grouped, range(ORDERS)).join(mixed.where("groups > 1").drop("groups").transform(checkpointed), place)


def _own_shingles(rows: DataFrame, shingles: DataFrame) -> DataFrame:
    """(id, own): how many shingles of each set in the open regions no other group there has."""
    held = rows.select("id", "component").distinct().join(shingles, "id").select("id", "component", F.explode("set").alias("shingle"))
    ends = [F.min("component").alias("lo"), F.max("component").alias("hi")]
    own = held.groupBy("shingle").agg(*ends).where("lo = hi")
    return held.join(own.select("shingle"), "shingle").groupBy("id").agg(F.count("*").alias("own"))


def _across_groups(rows: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """All pairs (a, b) of different groups that share a region, unless their sizes, bits or own shingles rule out a link.

    A region's largest group may be large; its sets are compared with the region's other sets only.
    """
    own = _own_shingles(rows, shingles).transform(checkpointed)
    rows = rows.drop("deeper").join(own, "id", "left").fillna(0, ["own"])
    n, m, x, y = (F.col(c) for c in ("a.n", "b.n", "a.own", "b.own"))
    apart = sum(F.bit_count(F.col("a.bits")[k].bitwiseXOR(F.col("b.bits")[k])) for k in (0, 1))
    common = F.least(n - x, m - y)
    pairs = rows.where("component <> main").alias("a").join(
        rows.alias("b"),
        (F.col("a.order") == F.col("b.order")) & (F.col("a.region") == F.col("b.region"))
        & (F.col("a.component") != F.col("b.component"))
        & ((F.col("b.component") == F.col("b.main")) | (F.col("a.id") < F.col("b.id")))
        & (common >= similarity * (n + m - common) - 1e-6) & (apart <= _BITS_APART),
    )
    return pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _full_sets(ids: DataFrame, documents: DataFrame, shingle_words: int) -> DataFrame:
    """(id, set): the shingles of these documents."""
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(ids.distinct(), "id").dropDuplicates(["id"])
    return texts.select("id", _shingles(shingle_words).alias("set"))


def _confirmed(pairs: DataFrame, full: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    side = lambda name: full.select(F.col("id").alias(name), F.col("set").alias(f"_{name}"))
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    alike = 100 * common >= F.round(100 * F.lit(similarity), 6) * union
    return pairs.join(side("a"), "a").join(side("b"), "b").where(alike).select("a", "b").transform(checkpointed)


def group_near_copies(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``documents``.

    Documents are linked if their sets of lower-cased ``shingle_words``-word shingles have at
    least this Jaccard similarity. ``component_id`` is the smallest doc_id that links reach, and
    ``kept`` marks the document that bears it. A text with fewer words is one shingle. Null texts and texts
    without words have no shingles and no links, and are kept. Repeated rows are each returned;
    other columns are ignored. The forest is tuned to similarities of 0.8 and more.
    """
    work_dir(documents.sparkSession)
    rows = documents.select("doc_id", _entry(shingle_words).alias("e")).select("doc_id", "e.*").transform(checkpointed)
    first = F.min_by(F.struct("labels", "bits"), "doc_id").alias("first")
    sets = rows.where("n > 0").groupBy(*_SAME).agg(F.min("doc_id").alias("id"), first).select(*_SAME, "id", "first.*").transform(checkpointed)

    grouped = lambda links: connected_components(links).withColumnRenamed("node", "id")
    entries = _with_company(sets.select("id", "n", "labels", "bits")).transform(checkpointed)
    # The texts are moved and split once, for all steps that need full sets.
    full = _full_sets(entries.select("id"), documents, shingle_words).transform(checkpointed)
    confirmed = lambda pairs: _confirmed(pairs, full, similarity)
    alone = entries.withColumn("component", F.col("id"))
    links = confirmed(_neighbours(_in_shared_orders(alone, range(0, ORDERS, ORDERS // FIRST)), similarity))
    while True:
        groups = grouped(links)
        crowded = _open_regions(entries, groups)
        more = confirmed(_neighbours(crowded, similarity))
        if more.isEmpty():
            break
        links = links.unionByName(more)
    links = links.unionByName(confirmed(_across_groups(crowded, full, similarity)))
    named = sets.select(*_SAME, "id").join(grouped(links), "id", "left").select(
        *_SAME, F.coalesce("component", "id").alias("component")
    ).transform(checkpointed)
    found = rows.select("doc_id", *_SAME).join(named, _SAME, "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
