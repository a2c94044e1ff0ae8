"""Text jobs: the remark vocabulary and per-record TF-IDF weights."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.operators import cleaning as C
from stackwise.operators import text as T
from stackwise.plans import sqltext as Q
from stackwise.sources.tables import read_table

ID = config.ID_COL


def labelled_documents(spark: SparkSession, tables_dir: str, column: str = "REMARKS") -> DataFrame:
    """``(INDEX_NR, text)``: the stripped text of each distinct labelled record, NULL as empty."""
    raw = C.normalize_columns(read_table(spark, tables_dir, "strike_reports"))
    docs = raw.select(ID, C.parse_label(config.LABEL_COL).alias("label"), C.text_channel(raw, column).alias("text"))
    return C.distinct_records(docs.where(F.col("label").isNotNull())).select(ID, "text")


def fit_text_features(docs: DataFrame, min_df: int = 5, max_df: float = 0.95, max_features: int = 2000):
    """Vocabulary, term frequencies and the document count of a document table."""
    docs = docs.cache()
    n_docs = docs.count()
    tf = T.term_frequencies(docs, ID, "text")
    vocab = T.build_vocabulary(tf, n_docs, min_df, max_df, max_features)
    return vocab, tf, n_docs


def text_vocabulary(spark: SparkSession, tables_dir: str, column: str = "REMARKS") -> DataFrame:
    """Words and word pairs of the remarks kept by document frequency and total count."""
    vocab, _, _ = fit_text_features(labelled_documents(spark, tables_dir, column))
    return vocab


def tfidf(spark: SparkSession, tables_dir: str, column: str = "REMARKS") -> DataFrame:
    """Sublinear TF-IDF weight of every vocabulary term of every remark, unit L2 norm per record."""
    vocab, tf, n_docs = fit_text_features(labelled_documents(spark, tables_dir, column))
    return T.tfidf_weights(tf, vocab.cache(), n_docs, ID).select(ID, "term", "weight")


_STOPS = "[" + ", ".join(Q.quote(w) for w in config.english_stop_words()) + "]"
_TERMS_CTE = (
    f"docs AS (SELECT * FROM (SELECT DISTINCT ON (INDEX_NR) INDEX_NR, {Q.parse_label('INDICATED_DAMAGE')} AS label, "
    f"coalesce({Q.strip('REMARKS')}, '') AS text FROM strike_reports) WHERE label IS NOT NULL), "
    f"tok AS (SELECT INDEX_NR, list_filter(regexp_extract_all(lower(text), '{T.TOKEN_PATTERN}'), lambda t: NOT list_contains({_STOPS}, t)) AS k FROM docs), "
    "terms AS (SELECT INDEX_NR, unnest(k || list_transform(range(1, len(k)), lambda i: k[i] || ' ' || k[i + 1])) AS term FROM tok), "
    "tf AS (SELECT INDEX_NR, term, count(*) AS tf FROM terms GROUP BY ALL), "
    "st AS (SELECT term, count(*) AS doc_freq, sum(tf) AS term_count FROM tf GROUP BY term), "
    "kept AS (SELECT * FROM st WHERE doc_freq >= 5 AND doc_freq <= 0.95::DOUBLE * (SELECT count(*) FROM docs) "
    "ORDER BY term_count DESC, term LIMIT 2000), "
    "vocab AS (SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS index, doc_freq, term_count::BIGINT AS term_count FROM kept)"
)
TEXT_VOCABULARY_SQL = f"WITH {_TERMS_CTE} SELECT * FROM vocab"
TFIDF_SQL = (
    f"WITH {_TERMS_CTE}, raw AS (SELECT tf.INDEX_NR, tf.term, (1.0::DOUBLE + ln(tf.tf)) * "
    "(ln((1.0::DOUBLE + (SELECT count(*) FROM docs)) / (1.0::DOUBLE + v.doc_freq)) + 1.0::DOUBLE) AS r "
    "FROM tf JOIN vocab v USING (term)) "
    "SELECT INDEX_NR, term, r / sqrt(sum(r * r) OVER (PARTITION BY INDEX_NR)) AS weight FROM raw"
)
