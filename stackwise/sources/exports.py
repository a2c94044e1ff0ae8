"""Writers for the score exports and the submission file."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write a headed CSV folder; refuses to overwrite.

    By default each task writes its own part (parts follow the frame's order when it is
    range-partitioned). ``single_file`` gathers the ordered rows into one part, for
    consumers that need exactly one file.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


def csv_part_files(path: str) -> list[str]:
    return sorted(os.path.join(path, f) for f in os.listdir(path) if f.startswith("part-") and f.endswith(".csv"))
