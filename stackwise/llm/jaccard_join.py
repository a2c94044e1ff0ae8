"""Similarity join of documents by the Jaccard similarity of their word shingles.

The join is a grouped prefix join. Equal sets count once. Sets that share a prefix under
some order of the shingles are candidates; all others are left behind at once. Among the
candidates, shingles are ordered from rare to common, documents with the same size and
prefix form a group, and groups that share a prefix shingle are paired, filtered by what
their sizes and unique shingles still allow, and expanded for exact verification.

The result is what the links connect, so a pair that is connected already need not be
verified: each document is first compared with the most typical one it shares a shingle with, and
just the pairs that still lie in different components follow.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from stackwise.llm.components import connected_components
from stackwise.llm.word_sets import prefix_names, set_names, shingle_sets
from stackwise.session import checkpointed, work_dir

_SIGNATURE = StructType().add("n", LongType()).add("a", LongType()).add("b", LongType())
_NEEDED_BITS = 24
_MEETING = StructType().add("tag", LongType()).add("names", ArrayType(LongType())).add("needed", LongType())


def _struct(rows: list[tuple], kind: StructType, types: list[pa.DataType]) -> pa.Array:
    columns = list(zip(*rows)) or [[]] * len(types)
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=kind.names)


def _signature(shingle_words: int) -> Column:
    """The size of a text's set and its two names."""

    @F.arrow_udf(_SIGNATURE)
    def signature(texts: pa.Array) -> pa.Array:
        return _struct([(len(s), *set_names(s)) for s in shingle_sets(texts, shingle_words)], _SIGNATURE, [pa.int64()] * 3)

    return signature("text")


def _meeting(shingle_words: int, similarity: float) -> Column:
    """A short tag of a text's set, the names of its prefixes, and how many of them a partner shares."""

    @F.arrow_udf(_MEETING)
    def meeting(texts: pa.Array) -> pa.Array:
        rows = [(set_names(s)[0] & 0xFFFFFFFF, *prefix_names(s, similarity)) for s in shingle_sets(texts, shingle_words)]
        return _struct(rows, _MEETING, [pa.int64(), pa.list_(pa.int64()), pa.int64()])

    return meeting("text")


def _shingles(shingle_words: int) -> Column:
    @F.arrow_udf(ArrayType(LongType()))
    def shingles(texts: pa.Array) -> pa.Array:
        return pa.array([s.view("int64") for s in shingle_sets(texts, shingle_words)], pa.list_(pa.int64()))

    return shingles("text")


def _may_link(similarity: float) -> Column:
    """Whether what is known of rows a and b leaves room for a link.

    A shingle that one set alone has is missing from its partner. So is one of its prefix that
    the partner's prefix lacks, if it comes before that prefix's end; this holds for the whole
    prefix that ends first. Both sides' surplus differs by the difference in size.
    """
    n, m = F.col("a.n"), F.col("b.n")
    common = F.size(F.array_intersect("a.prefix", "b.prefix"))
    lacking = lambda own, other: F.col(f"{own}.unique") + F.when(
        F.col(f"{own}.last") <= F.col(f"{other}.last"), F.size(f"{own}.prefix") - common
    ).otherwise(0)
    surplus = F.greatest(lacking("a", "b"), lacking("b", "a") + n - m)
    return (2 * surplus - (n - m)) * (1 + similarity) <= (1 - similarity) * (n + m) + 1e-6


def _prefixed(sets: DataFrame, similarity: float) -> DataFrame:
    """(id, n, unique, prefix, last): how many shingles no other set has, the rarest shared ones,
    and the place of the last of them in the order.

    Two similar sets have a shingle of their prefixes in common, so a set whose prefix is
    filled by unique shingles has no partner and is left out.
    """
    shingles = sets.select("id", F.explode("shingles").alias("shingle"))
    shared = shingles.withColumn("df", F.count("*").over(Window.partitionBy("shingle"))).where("df > 1")
    rows = shared.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("df", "shingle"))).alias("shared")).join(sets.select("id", "n"), "id")
    unique = F.col("n") - F.size("shared")
    length = F.col("n") - F.ceil(similarity * F.col("n") - 1e-6) + 1 - unique
    prefix = F.slice("shared", F.lit(1), length.cast("int"))
    return rows.where(length > 0).select("id", "n", unique.alias("unique"), prefix.alias("prefix")).withColumns(
        {"prefix": F.col("prefix.shingle"), "last": F.element_at("prefix", -1)}
    )


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by their exact intersection."""
    side = lambda name: sets.select(F.col("id").alias(name), F.col("shingles").alias(f"_{name}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    common = F.size(F.array_intersect("_a", "_b"))
    union = F.size("_a") + F.size("_b") - common
    return both.where(100 * common >= F.round(100 * F.lit(similarity), 6) * union).select("a", "b")


def _links(sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that connect the same sets as all links together do."""
    rows = _prefixed(sets, similarity).withColumn("group", F.xxhash64("n", "prefix")).transform(checkpointed)
    groups = rows.groupBy("group").agg(
        F.min(F.struct("unique", "id", "n")).alias("first"), F.first("prefix").alias("prefix")
    ).select("group", "first.*", "prefix").transform(checkpointed)
    entries = groups.select("group", "id", "n", "unique", F.explode("prefix").alias("shingle"))
    typical = entries.groupBy("shingle").agg(F.min(F.struct("unique", "id", "n")).alias("t")).select("shingle", "t.*").transform(checkpointed)
    near = entries.alias("a").join(typical.alias("b"), "shingle").where("a.id <> b.id").groupBy("a.id").agg(
        F.min(F.struct("b.unique", "b.id")).alias("t")
    ).select(F.col("id").alias("x"), F.col("t.id").alias("y"))
    own = rows.alias("a").join(groups.alias("b"), "group").where("a.id <> b.id").select(
        F.col("a.id").alias("x"), F.col("b.id").alias("y")
    )
    ends = [F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")]
    first = _verified(near.select(*ends).unionByName(own.select(*ends)).distinct(), sets, similarity).transform(checkpointed)

    parts = connected_components(first).withColumnRenamed("node", "id")
    placed = rows.join(parts, "id", "left").withColumn("component", F.coalesce("component", "id")).transform(checkpointed)
    open_entries = placed.select("id", "component", F.explode("prefix").alias("shingle"))
    mixed = open_entries.groupBy("shingle").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    # Whole prefixes join only the few entries that are left, not every shingle of theirs.
    left = open_entries.join(mixed.select("shingle"), "shingle").select("id", "shingle").transform(checkpointed).join(placed, "id").transform(checkpointed)
    pairs = (
        left.alias("a").join(left.alias("b"), (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.component") < F.col("b.component")) & _may_link(similarity)
            & (F.element_at(F.array_intersect("a.prefix", "b.prefix"), 1) == F.col("a.shingle")))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    )
    return first.unionByName(_verified(pairs, sets, similarity))


def link_documents(documents: DataFrame, shingle_words: int = 3, similarity: float = 0.9) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``.

    Documents are linked if their sets of lower-cased ``shingle_words``-word shingles have at
    least this Jaccard similarity; ``component_id`` is the smallest doc_id that links reach. A
    text with fewer words is one shingle. Null texts and texts without words have no
    shingles and no links. Repeated rows are each returned; other columns are ignored.
    """
    work_dir(documents.sparkSession)
    rows = documents.select("doc_id", _signature(shingle_words).alias("s")).select("doc_id", "s.*").transform(checkpointed)
    same = ["n", "a", "b"]
    sets = rows.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("id")).transform(checkpointed)
    # Two different sets meet at a name if their tags differ. The names are not written out
    # with the rows above: making them takes less than keeping them.
    named = documents.select(F.col("doc_id").alias("id"), _meeting(shingle_words, similarity).alias("m"))
    by_name = Window.partitionBy("name")
    # A tag carries the number needed in its last bits, since there are hundreds of these rows for each text.
    tag = F.shiftleft("m.tag", _NEEDED_BITS).bitwiseOR(F.col("m.needed")).alias("tag")
    needed = F.max("tag").bitwiseAND(F.lit((1 << _NEEDED_BITS) - 1))
    met = named.select("id", tag, F.explode("m.names").alias("name")).withColumns(
        {"lo": F.min("tag").over(by_name), "hi": F.max("tag").over(by_name)}
    ).where("lo < hi").groupBy("id", "tag").agg(F.count("*").alias("met"), needed.alias("needed")).where("met >= needed").select("id").distinct()
    candidates = met.join(sets.select("id"), "id").transform(checkpointed)
    texts = documents.select(F.col("doc_id").alias("id"), "text").join(candidates, "id").dropDuplicates(["id"])
    chosen = texts.select("id", _shingles(shingle_words).alias("shingles")).withColumn("n", F.size("shingles").cast("bigint")).transform(checkpointed)
    parts = connected_components(_links(chosen, similarity)).withColumnRenamed("node", "id")
    named_sets = sets.select(*same, "id").join(parts, "id", "left").select(*same, F.coalesce("component", "id").alias("component")).transform(checkpointed)
    return rows.select("doc_id", *same).join(named_sets, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def keep_one_of_each(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """The documents, with all their columns, without near copies: one row of each group stays.

    The one with the smallest doc_id stays, and of rows that repeat a doc_id and its text one.
    Texts without words are no copies of each other if their doc_ids differ.
    """
    linked = link_documents(documents, shingle_words, similarity)
    ids = linked.groupBy("doc_id").agg(F.max(F.col("component_id") != F.col("doc_id")).alias("_copy"), F.count("*").alias("rows"))
    marked = ids.where("_copy or rows > 1").select("doc_id", "_copy").transform(checkpointed)
    # A single join, whose order also serves to find repeated rows, moves the documents only once.
    left = documents.join(marked, "doc_id", "left").where("_copy is null or not _copy")
    nth = F.row_number().over(Window.partitionBy("doc_id", "text").orderBy("doc_id"))
    return left.withColumn("_nth", nth).where("_copy is null or _nth = 1").select(*documents.columns)
