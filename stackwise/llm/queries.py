"""Ready-made jobs over the tables documents, pages, labels, benchmark and embeddings.

Each takes a session and the folder of the tables and works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise.llm.decontamination import find_leaks
from stackwise.llm.extraction import extract_pages
from stackwise.llm.jaccard_join import link_documents
from stackwise.llm.language import fit_language_model, identify_languages
from stackwise.llm.mixing import fit_domain_model, mix_documents
from stackwise.llm.near_copies import group_near_copies
from stackwise.llm.passages import remove_repeats
from stackwise.llm.sharding import shard_documents
from stackwise.llm.topk import top_k
from stackwise.llm.url_filter import judge_urls, label_by_opening
from stackwise.sources.tables import read_table

URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)
SHARDS = 8
#: Shares of the mixture: good texts stay nearly whole, toxic ones nearly vanish.
TARGETS = {"good": 0.88, "poor": 0.11, "toxic": 0.01}


def _remainder(divisor: int) -> Column:
    """A document's fixed lot, by the checksum of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(divisor))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page's url, by fixed rules and path templates."""
    pages = read_table(spark, tables_dir, "pages")
    labelled = label_by_opening(pages, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    return judge_urls(pages, labelled, URL_RULES)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document leaks, with the share of it that was found."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(4) == 2
    model = fit_language_model(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in eight shards of equal bytes, with their places in the shard."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"), shards=SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, at a similarity of 0.9 over three-word shingles."""
    return link_documents(read_table(spark, tables_dir, "documents"), shingle_words=3, similarity=0.9)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without passages that an earlier one has, as a digest."""
    return remove_repeats(read_table(spark, tables_dir, "documents"), digest=True).withColumnRenamed("kept", "kept_sha256")


def labelled_domains(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, text, domain) of the labelled documents: toxic, else good or poor."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 1, "good").when(F.col("quality") == 0, "poor")
    return documents.select("doc_id", "text").join(labels.select("doc_id", domain.alias("domain")), "doc_id")


def mixture_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often to draw every document so that domains meet their target shares."""
    documents = read_table(spark, tables_dir, "documents")
    model = fit_domain_model(labelled_domains(documents, read_table(spark, tables_dir, "labels")))
    return mix_documents(documents, model, TARGETS)


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies, at a similarity of 0.8 over pairs of words, and which one to keep."""
    return group_near_copies(read_table(spark, tables_dir, "documents"), shingle_words=2, similarity=0.8)
