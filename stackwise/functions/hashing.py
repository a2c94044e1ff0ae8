"""Portable seeded hashes.

Random draws (folds, samples, subsets) are ranks by a hash of a salt and the record
number, so they do not depend on partitioning, row order or the executor count, and
reruns with the same seed agree. The hash is the first 8 hex digits of
``md5('<salt>:<id>')`` read as an unsigned 32-bit integer, which SQL engines can
reproduce as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_BITS = 32


def seeded_hash(salt: str | int, id_col: Column | str) -> Column:
    """Unsigned 32-bit hash of ``'<salt>:<id>'`` as a bigint."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{salt}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_sql(salt: str | int, id_expr: str) -> str:
    """The same hash as a DuckDB expression, for reference queries."""
    return f"CAST('0x' || substr(md5('{salt}:' || CAST({id_expr} AS VARCHAR)), 1, 8) AS BIGINT)"
