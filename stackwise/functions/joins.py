"""Joins of tables that both hold a row for each record."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_records(left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join by sorting and merging, so that neither side passes through the driver.

    Spark judges a few narrow columns by the size of their compressed file, which is a small part of
    what they take in memory, and would broadcast all records.
    """
    return left.join(right.hint("merge"), on, how)
