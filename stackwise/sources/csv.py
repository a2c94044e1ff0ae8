"""Scan of a headed CSV report export with missing-value spellings and type inference.

The export, one file or a folder of them, is read in blocks as strings (multi-line cells and
doubled quotes allowed); the missing-value spellings become NULL; then a single aggregate profiles every column
(how many non-NULL cells parse as integers or as decimal numbers) and each column is
cast to the narrowest type all its cells fit: bigint, then double, else string.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwise import config
from stackwise.functions.strings import DECIMAL_PATTERN, INTEGER_PATTERN

_FORMAT = {
    "quote": '"', "escape": '"', "emptyValue": "", "multiLine": "true", "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
_PIECES = pa.schema([("record", pa.string()), ("file", pa.string()), ("start", pa.int64()), ("begins", pa.bool_())])


def _pieces(inside: set[tuple[str, int]], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records put together from their lines, headers left out.

    A record that a block's edge cuts comes as a piece from each block, with the block's place and whether it
    begins there. ``inside`` names the blocks that start within a quoted cell.
    """
    block, rest, quoted, cut, header = None, None, False, False, False

    def piece(records: pa.Array, begins: bool | None = None) -> pa.RecordBatch:
        place = [None, None] if begins is None else block
        columns = [pa.array([x] * len(records), t) for x, t in zip((*place, begins), _PIECES.types[1:])]
        return pa.RecordBatch.from_arrays([records, *columns], schema=_PIECES)

    def joined(lines: pa.Array, starts: np.ndarray) -> pa.Array:
        offsets = pa.array(np.append(starts, len(lines)), pa.int32())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")

    for batch in batches:
        files, places = batch["file"].dictionary_encode(), batch["start"].to_numpy()
        file = files.indices.to_numpy()
        edges = np.flatnonzero((np.diff(file) != 0) | (np.diff(places) != 0)) + 1
        for a, b in zip([0, *edges], [*edges, len(places)]):
            if a == b:
                continue
            here = (files.dictionary[int(file[a])].as_py(), int(places[a]))
            if here != block:
                if rest:
                    yield piece(joined(rest, np.array([0])), not cut)
                block, rest, header = here, pa.array([], pa.string()), here[1] == 0
                quoted = cut = here in inside
            lines = batch["value"].slice(a, b - a)
            odd = np.cumsum(pc.count_substring(lines, '"').to_numpy()) + quoted
            begins = np.append(quoted, odd[:-1]) % 2 == 0
            starts = np.flatnonzero(begins) + len(rest)
            if quoted:
                starts = np.append(0, starts)
            lines, quoted = pa.concat_arrays([rest, lines]), bool(odd[-1] % 2)
            rest = lines.slice(starts[-1]) if quoted else lines.slice(len(lines))
            records = joined(lines, starts)
            records = records.slice(0, len(records) - quoted)
            if cut and len(records):
                yield piece(records.slice(0, 1), False)
                records, cut = records.slice(1), False
            if header and len(records):
                records, header = records.slice(1), False
            yield piece(records)
    if rest:
        yield piece(joined(rest, np.array([0])), not cut)


def _records(spark: SparkSession, path: str) -> DataFrame:
    """(record) for every record below the header, as text; a large file is read by many tasks.

    Blocks end at line breaks, which may lie in a quoted cell. Whether one does follows from the number
    of quotes before it, so cells that hold quotes must be quoted and double them.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes")
    inside, file, seen = set(), None, 0
    for r in lines.groupBy("file", "start").agg(quotes).orderBy("file", "start").collect():
        file, seen = r["file"], seen if r["file"] == file else 0
        if seen % 2:
            inside.add((file, r["start"]))
        seen += r["quotes"]
    pieces = lines.mapInArrow(partial(_pieces, inside), "record string, file string, start long, begins boolean")
    records = pieces.where("file is null").select("record")
    if inside:
        before = Window.partitionBy("file").orderBy("start", "begins")
        cut = pieces.where("file is not null").withColumn("nth", F.sum(F.col("begins").cast("int")).over(before))
        parts = F.array_sort(F.collect_list(F.struct("start", "begins", "record")))
        records = records.unionByName(
            cut.groupBy("file", "nth").agg(parts.alias("parts")).select(F.array_join("parts.record", "\n").alias("record"))
        )
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record <> ''")


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every cell as stored, as a string; an absent or empty cell may be NULL."""
    names = spark.read.options(header=True, **_FORMAT).csv(path).columns
    schema = ", ".join(f"`{name.replace('`', '``')}` string" for name in names)
    return _records(spark, path).select(F.from_csv("record", schema, {**_FORMAT, "lineSep": "\n"}).alias("r")).select("r.*")


def missing_to_null(df: DataFrame, spellings: list[str] = config.CSV_NA_SPELLINGS) -> DataFrame:
    """Whole, case-sensitive, unstripped cell values in ``spellings`` become NULL."""
    return df.select(*[F.when(~F.col(c).isin(spellings), F.col(c)).alias(c) for c in df.columns])


def column_types(df: DataFrame) -> dict[str, str]:
    """bigint, double or string per column, from one aggregate over all columns."""
    aggs = []
    for c in df.columns:
        col = F.col(c)
        aggs += [
            F.count(col).alias(f"n_{c}"),
            F.count_if(col.rlike(INTEGER_PATTERN) & col.try_cast("bigint").isNotNull()).alias(f"i_{c}"),
            F.count_if(col.rlike(DECIMAL_PATTERN)).alias(f"d_{c}"),
        ]
    row = df.agg(*aggs).collect()[0]
    types = {}
    for c in df.columns:
        n = row[f"n_{c}"]
        if n == 0:
            types[c] = "string"
        elif row[f"i_{c}"] == n:
            types[c] = "bigint"
        elif row[f"d_{c}"] == n:
            types[c] = "double"
        else:
            types[c] = "string"
    return types


def scan_reports_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export: missing spellings to NULL, each column at its inferred type."""
    raw = missing_to_null(read_raw_csv(spark, path)).cache()
    types = column_types(raw)
    return raw.select(*[
        (F.col(c).try_cast(t) if t != "string" else F.col(c)).alias(c) for c, t in types.items()
    ])
