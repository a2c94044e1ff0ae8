"""Removal of passages that an earlier document has too.

Recompression (see ``recompression``) gives equal passages equal symbols, of which a few serve
as anchors. Anchors that several documents share mark where repeats can be; only there are
all windows of the required length compared, exactly. Texts that are equal as a whole are
settled by their hash alone.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from stackwise.llm.recompression import BEFORE, anchors
from stackwise.llm.words import gram_hashes, text_pieces
from stackwise.session import work_dir

PASSAGE_WORDS = 13
_LONGS = ArrayType(LongType())


def _anchor_keys(passage: int) -> Column:
    @F.arrow_udf(_LONGS)
    def keys(texts: pa.Array) -> pa.Array:
        out = []
        for piece in text_pieces(texts):
            at, names, _ = anchors(piece, piece.hashes(), passage)
            edges = np.searchsorted(at, piece.first)
            out.extend(np.unique(names[a:b]).view(np.int64) for a, b in zip(edges, edges[1:]))
        return pa.array(out, pa.list_(pa.int64()))

    return keys("text")


def _window_columns(passage: int) -> Column:
    """Hashes and positions of the windows around the anchors listed in ``keys``; null without keys."""

    @F.arrow_udf(StructType().add("hash", _LONGS).add("start", _LONGS))
    def windows(texts: pa.Array, keys: pa.Array) -> pa.Array:
        hashes, starts, row = [], [], 0
        listed = keys.is_valid()
        place = pc.if_else(listed, pc.subtract(pc.cumulative_sum(listed.cast(pa.int64())), 1), None)
        keys = keys.filter(listed)
        for piece in text_pieces(texts.filter(listed)):
            words = piece.hashes()
            at, names, reach = anchors(piece, words, passage)
            grams = gram_hashes(words, passage)
            edges = np.searchsorted(at, piece.first)
            for k, (a, b) in enumerate(zip(edges, edges[1:])):
                shared = keys[row].values.to_numpy().view(np.uint64)
                row += 1
                hits = at[a:b][np.isin(names[a:b], shared)]
                near = np.unique((hits[:, None] - np.arange(BEFORE, reach + 1)).ravel())
                near = near[(near >= piece.first[k]) & (near + passage <= piece.first[k + 1])]
                hashes.append(grams[near].view(np.int64))
                starts.append(near - piece.first[k])
        kind = pa.list_(pa.int64())
        found = [pa.array(rows, kind).take(place) for rows in (hashes, starts)]
        return pa.StructArray.from_arrays(found, names=["hash", "start"])

    return windows("text", "keys")


_KEPT = StructType().add("n_words", LongType()).add("n_removed", LongType()).add("kept", StringType())


def _kept_column(passage: int, digest: bool) -> Column:
    """Word counts and what is left: without the windows at ``starts``, or nothing of a whole copy."""

    @F.arrow_udf(_KEPT)
    def kept(texts: pa.Array, starts: pa.Array, copy: pa.Array) -> pa.Array:
        rows, row = [], 0
        whole = copy.to_numpy(zero_copy_only=False)
        for piece in text_pieces(texts):
            data = piece.data.tobytes()
            for a, b in zip(piece.first, piece.first[1:]):
                n = int(b - a)
                cover = np.zeros(n + 1, dtype=np.int64)
                if whole[row] and n >= passage:
                    cover[0] = 1
                elif starts[row].is_valid:
                    begin = starts[row].values.to_numpy()
                    np.add.at(cover, begin, 1)
                    np.add.at(cover, begin + passage, -1)
                stay = a + np.flatnonzero(np.cumsum(cover[:-1]) == 0)
                text = b" ".join([data[s:e] for s, e in zip(piece.starts[stay].tolist(), piece.ends[stay].tolist())])
                rows.append((n, n - len(stay), hashlib.sha256(text).hexdigest() if digest else text.decode()))
                row += 1
        columns = list(zip(*rows)) or [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.string()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=_KEPT.names)

    return kept("text", "starts", "copy")


def remove_repeats(documents: DataFrame, passage: int = PASSAGE_WORDS, digest: bool = False) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for every row of ``documents``.

    A word goes if it lies in a run of ``passage`` words that also occurs in a document with a
    smaller doc_id, judged on the texts as given. ``kept`` joins the words that stay by one
    blank; with ``digest`` it is the SHA-256 of that text. Null texts and texts without words
    keep nothing and lose nothing. Rows with the same doc_id never count as earlier than one
    another; other columns are ignored.
    """
    work_dir(documents.sparkSession)
    docs = documents.select("doc_id", "text")
    names = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.crc32("text").alias("crc"), F.length("text").alias("size"))
    same = ["hash", "crc", "size"]
    firsts = names.where("size > 0").groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").checkpoint()
    copies = names.join(firsts, same).where("doc_id > first").select("doc_id").distinct().checkpoint()

    keys = docs.select("doc_id", F.explode(_anchor_keys(passage)).alias("key"))
    by_key = Window.partitionBy("key")
    shared = (
        keys.withColumns({"lo": F.min("doc_id").over(by_key), "hi": F.max("doc_id").over(by_key)}).where("lo < hi")
        .select("doc_id", "key").join(copies, "doc_id", "left_anti")
        .groupBy("doc_id").agg(F.collect_set("key").alias("keys")).checkpoint()
    )
    # A left join like the one below, so that Spark moves the texts once for both.
    windows = docs.join(shared, "doc_id", "left").select("doc_id", _window_columns(passage).alias("w")).select(
        "doc_id", F.explode(F.arrays_zip("w.hash", "w.start")).alias("w")
    ).select("doc_id", "w.hash", "w.start")
    repeated = windows.withColumn("lo", F.min("doc_id").over(Window.partitionBy("hash"))).where("lo < doc_id")
    starts = repeated.groupBy("doc_id").agg(F.collect_set("start").alias("starts"), F.lit(False).alias("copy"))
    marked = starts.unionByName(copies.select("doc_id", F.lit(None).cast("array<bigint>").alias("starts"), F.lit(True).alias("copy")))
    return docs.join(marked, "doc_id", "left").withColumn("copy", F.coalesce("copy", F.lit(False))).select(
        "doc_id", _kept_column(passage, digest).alias("k")
    ).select("doc_id", "k.*")
