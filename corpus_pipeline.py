"""From raw documents to shards for training, in five stages.

Every stage takes (spark, documents, folder of the tables) and returns documents again, which
are written out before the next stage reads them. The last one returns each document's
place in its shard.

Documents with a null or empty text are in no language and go in the first stage. Any other
column may be null. Of rows that repeat a doc_id and its text, one stays; of equal or similar texts,
the one with the smallest doc_id. Columns beyond those of the documents table pass through all
stages but the last. An empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.llm.decontamination import drop_leaking
from stackwise.llm.jaccard_join import keep_one_of_each
from stackwise.llm.language import UNDETERMINED, fit_language_model
from stackwise.llm.mixing import fit_domain_model, mix_documents
from stackwise.llm.queries import SHARDS, TARGETS, labelled_domains
from stackwise.llm.sharding import shard_documents
from stackwise.session import dropping_shuffles, new_output_dir
from stackwise.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no language that can be told; fill in the language where it is missing.

    If no document names its language, there is nothing to learn from and all of them stay.
    """
    model = fit_language_model(docs)
    if model is None:
        return docs
    found = docs.withColumn("_found", model.column("text")).where(F.col("_found.lang") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "_found.lang")).select(*docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs, shingle_words=5, similarity=0.8)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaking(docs, read_table(spark, tables_dir, "benchmark"))


def mix_domains(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep each document as often as its rate says, at most once."""
    model = fit_domain_model(labelled_domains(docs, read_table(spark, tables_dir, "labels")))
    dropped = mix_documents(docs, model, TARGETS).where("copies = 0").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place every remaining document in a shard."""
    return shard_documents(docs, shards=SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_copies", remove_near_copies),
    ("benchmark", remove_benchmark_leaks),
    ("mixture", mix_domains),
    ("shards", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents, each reading what the one before has written."""

    def step(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        written = new_output_dir(spark, name)
        result = function(spark, docs, tables_dir)
        with dropping_shuffles(spark):
            result.write.parquet(written)
        return spark.read.parquet(written)

    return reduce(step, STAGES, read_table(spark, tables_dir, "documents"))
