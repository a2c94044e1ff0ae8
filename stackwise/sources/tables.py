"""Readers for the named Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def model_registry_rows(spark: SparkSession, tables_dir: str) -> list[dict]:
    """The model configuration table as a list of dicts, in stored order.

    The registry is configuration (one row per model, a few dozen rows), so it is the
    one table read onto the driver.
    """
    return [r.asDict() for r in read_table(spark, tables_dir, "model_registry").collect()]
