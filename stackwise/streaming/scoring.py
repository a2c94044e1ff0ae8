"""Structured Streaming scorer: reports arrive as files, each record is scored once.

The stream drops repeated record numbers with the state store (``dropDuplicates`` on
INDEX_NR, no watermark, so a late report is never dropped for being late), then each
micro-batch is staged as a plain table (cutting the streaming lineage), scored with the saved run
and appended to the output table. A batch
writes into its own ``batch_id=<n>`` folder and is skipped when that folder is already
complete, so a restart from the checkpoint replays an unfinished batch without
emitting any record twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from stackwise import config
from stackwise.sources import run_files


def _batch_done(path: str) -> bool:
    return run_files.exists(os.path.join(path, "_SUCCESS"))


def start_scoring_stream(
    spark: SparkSession,
    run_dir: str,
    source_dir: str,
    schema: T.StructType,
    output_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Start scoring report files that land in ``source_dir``; returns the running query."""
    from stackwise.plans.training import score_reports

    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
        .dropDuplicates([config.ID_COL])
    )

    def score_batch(batch: DataFrame, batch_id: int) -> None:
        target = os.path.join(output_dir, f"batch_id={batch_id}")
        if _batch_done(target):
            return
        staged = os.path.join(output_dir + "_arrived", f"batch_id={batch_id}")
        batch.write.mode("overwrite").parquet(staged)
        scored = score_reports(spark, run_dir, spark.read.parquet(staged))
        scored.write.mode("overwrite").parquet(target)

    writer = stream.writeStream.foreachBatch(score_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def scored_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Everything the stream has emitted so far: ``(INDEX_NR, INDICATED_DAMAGE)``."""
    return spark.read.parquet(output_dir).select(config.ID_COL, config.LABEL_COL)
