"""Distributed ranks and running sums.

A window partitioned only by a low-cardinality key (the label, the model) puts all of
its rows into one task per key. These helpers split the order into value buckets
instead: each bucket is totalled with a map-side aggregate, the small table of bucket
totals is prefix-summed, and a window partitioned by ``(key, bucket)`` adds the offset
of the buckets before it. The result equals the plain window while the heavy sort runs
in as many tasks as there are buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise.functions.hashing import HASH_BITS
from stackwise.functions.joins import join_records

DEFAULT_BUCKETS = 4096


def hash_bucket(hash_col: Column | str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of an unsigned 32-bit hash, monotone in the hash."""
    c = F.col(hash_col) if isinstance(hash_col, str) else hash_col
    width = (1 << HASH_BITS) // n_buckets
    return F.floor(c / F.lit(width)).cast("bigint")


def unit_bucket(score_col: Column | str, n_buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket of a score in [0, 1] (values outside are clipped), monotone in the score."""
    c = F.col(score_col) if isinstance(score_col, str) else score_col
    b = F.floor(c * F.lit(float(n_buckets))).cast("bigint")
    return F.least(F.greatest(b, F.lit(0)), F.lit(n_buckets - 1))


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    sums: dict[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Add inclusive running sums of ``sums`` within ``group_cols``.

    Rows are ordered by ``order``; ``bucket`` must be non-decreasing along that order
    (non-increasing when ``descending``). The join with the bucket totals sorts
    the rows by group and bucket, as the window after it needs them.
    """
    group_cols = list(group_cols)
    inputs = {f"_in_{name}": expr for name, expr in sums.items()}
    base = df.withColumn("_bucket", bucket)
    for name, expr in inputs.items():
        base = base.withColumn(name, expr)
    totals = base.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(name).alias(f"_tot{name}") for name in inputs]
    )
    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    before = (
        Window.partitionBy(*group_cols).orderBy(bucket_order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = totals.select(
        *group_cols,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot{name}").over(before), F.lit(0)).alias(f"_off{name}") for name in inputs],
    )
    joined = join_records(base, offsets, [*group_cols, "_bucket"])
    within = (
        Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = joined
    for name, in_name in zip(sums, inputs):
        out = out.withColumn(name, F.sum(in_name).over(within) + F.col(f"_off{in_name}"))
    return out.select(*df.columns, *[n for n in sums if n not in df.columns])


def seeded_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    hash_col: str,
    id_col: str,
    out: str = "rank",
    n_buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """1-based rank of each row within ``group_cols``, ordered by ``(hash_col, id_col)``."""
    ranked = running_sums(
        df,
        group_cols,
        hash_bucket(hash_col, n_buckets),
        [F.col(hash_col), F.col(id_col)],
        {out: F.lit(1).cast("bigint")},
    )
    return ranked
