"""Cleaning jobs over the raw report tables.

Each job takes the Spark session and the folder holding the tables, and returns a
DataFrame; ``*_SQL`` constants state the same result as DuckDB SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.operators import cleaning as C
from stackwise.plans import sqltext as Q
from stackwise.sources.tables import read_table


def _reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "strike_reports")


def _holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "strike_holdout")


def cleaned_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per strike report, NULL labels kept."""
    return C.clean_table(_reports(spark, tables_dir))


def labelled_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned reports whose label parses to 0 or 1."""
    return C.labelled_records(_reports(spark, tables_dir))


def cleaned_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per holdout report, any label column removed."""
    return C.drop_label(C.clean_table(_holdout(spark, tables_dir)))


def normalize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored and normalised name of every holdout column; fails on a collision."""
    holdout = _holdout(spark, tables_dir)
    C.normalize_columns(holdout)
    rows = C.column_name_map(holdout)
    return spark.createDataFrame(rows, "position int, source_name string, name string")


def prune_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report rows without the columns the models never use; repeats kept."""
    return C.prune_columns(C.normalize_columns(_reports(spark, tables_dir)))


PRUNE_COLUMNS_SQL = "SELECT * EXCLUDE ({}) FROM strike_reports".format(", ".join(config.DROP_COLUMNS))


def time_of_day_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw time and its Dawn/Day/Dusk/Night bucket per record."""
    df = C.distinct_records(C.normalize_columns(_reports(spark, tables_dir)).select("INDEX_NR", "TIME"))
    return df.select("INDEX_NR", "TIME", C.time_of_day_bucket("TIME").alias("bucket"))


TIME_OF_DAY_BUCKET_SQL = (
    f"SELECT DISTINCT ON (INDEX_NR) INDEX_NR, TIME, {Q.time_bucket('TIME')} AS bucket FROM strike_reports"
)


def time_of_day_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time of day per record, blank values filled from the time."""
    df = C.normalize_columns(_reports(spark, tables_dir)).select("INDEX_NR", "TIME", "TIME_OF_DAY")
    return C.time_of_day_backfill(C.distinct_records(df)).select("INDEX_NR", "TIME_OF_DAY")


TIME_OF_DAY_BACKFILL_SQL = (
    f"SELECT DISTINCT ON (INDEX_NR) INDEX_NR, CASE WHEN {Q.is_blank('TIME_OF_DAY')} "
    f"THEN {Q.time_bucket('TIME')} ELSE TIME_OF_DAY END AS TIME_OF_DAY FROM strike_reports"
)


def has_text_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether location, remarks and comments of each holdout report hold any text."""
    df = C.distinct_records(C.normalize_columns(_holdout(spark, tables_dir)))
    flagged = C.has_text_flags(df)
    return flagged.select("INDEX_NR", *[f"{c}_HAS_TEXT" for c in config.TEXT_FLAG_COLUMNS])


HAS_TEXT_FLAGS_SQL = "SELECT DISTINCT ON (INDEX_NR) INDEX_NR, " + ", ".join(
    f"(CASE WHEN {Q.is_blank(c)} THEN 0 ELSE 1 END)::INTEGER AS {c}_HAS_TEXT" for c in config.TEXT_FLAG_COLUMNS
) + " FROM strike_holdout"


def extract_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stripped remarks and comments per record, NULL as empty."""
    df = C.normalize_columns(_reports(spark, tables_dir))
    cols = [c for c in config.TEXT_COLUMNS if c in df.columns]
    df = C.distinct_records(df.select("INDEX_NR", *cols))
    return C.extract_text(df).select("INDEX_NR", *[f"{c}_TEXT" for c in config.TEXT_COLUMNS])


EXTRACT_TEXT_SQL = "SELECT DISTINCT ON (INDEX_NR) INDEX_NR, " + ", ".join(
    f"coalesce({Q.strip(c)}, '') AS {c}_TEXT" for c in config.TEXT_COLUMNS
) + " FROM strike_reports"


def coerce_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft mass class per record as a double, NULL when unparsable."""
    df = C.distinct_records(C.normalize_columns(_reports(spark, tables_dir)).select("INDEX_NR", "AC_MASS"))
    return C.coerce_numeric(df)


COERCE_NUMERIC_SQL = (
    f"SELECT DISTINCT ON (INDEX_NR) INDEX_NR, {Q.parse_decimal('AC_MASS')} AS AC_MASS FROM strike_reports"
)


def force_categorical(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight coded columns per record as canonical category text."""
    df = C.normalize_columns(_reports(spark, tables_dir)).select("INDEX_NR", *config.FORCED_CATEGORICAL)
    return C.force_categorical(C.distinct_records(df))


FORCE_CATEGORICAL_SQL = "SELECT DISTINCT ON (INDEX_NR) INDEX_NR, " + ", ".join(
    (f"{Q.canonical_double(c)} AS {c}" if c in Q.DOUBLE_CODES else c) for c in config.FORCED_CATEGORICAL
) + " FROM strike_reports"


def parse_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed label and its parsed value (1, 0 or NULL) per record."""
    df = C.distinct_records(C.normalize_columns(_reports(spark, tables_dir)).select("INDEX_NR", "INDICATED_DAMAGE"))
    return df.withColumn("label", C.parse_label("INDICATED_DAMAGE"))


PARSE_LABEL_SQL = (
    f"SELECT DISTINCT ON (INDEX_NR) INDEX_NR, INDICATED_DAMAGE, {Q.parse_label('INDICATED_DAMAGE')} AS label "
    "FROM strike_reports"
)


def drop_unlabeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record number and parsed label of every labelled training record."""
    reports = C.normalize_columns(_reports(spark, tables_dir))
    C.require_label(reports)
    labelled = C.drop_unlabeled(
        C.distinct_records(reports.select("INDEX_NR", "INDICATED_DAMAGE"))
        .withColumn("INDICATED_DAMAGE", C.parse_label("INDICATED_DAMAGE"))
    )
    return labelled.select("INDEX_NR", F.col("INDICATED_DAMAGE").alias("label"))


DROP_UNLABELED_SQL = (
    f"SELECT * FROM (SELECT DISTINCT ON (INDEX_NR) INDEX_NR, {Q.parse_label('INDICATED_DAMAGE')} AS label "
    "FROM strike_reports) WHERE label IS NOT NULL"
)


def normalize_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long form of every categorical value per record with missing spellings unified."""
    cleaned = cleaned_reports(spark, tables_dir)
    cats = C.columns_with_role(cleaned.schema, C.ROLE_CATEGORICAL)
    long = cleaned.select("INDEX_NR", *[C.normalize_missing(c).alias(c) for c in cats]).unpivot(
        ["INDEX_NR"], cats, "column", "value"
    )
    return long


NORMALIZE_MISSING_SQL = f"WITH {Q.CLEANED_REPORTS_CTE} {Q.normalized_long('cleaned')}"


def align_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned holdout with exactly the training feature columns, order and types."""
    train = cleaned_reports(spark, tables_dir).drop(config.LABEL_COL)
    return C.align_schema(cleaned_holdout(spark, tables_dir), train.schema)


ALIGN_SCHEMA_SQL = Q.cleaned_select("strike_holdout", with_label=False)


def column_roles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role of each cleaned column: id, label, target_encoded, categorical, numeric or time."""
    cleaned = cleaned_reports(spark, tables_dir)
    return spark.createDataFrame(C.column_roles(cleaned.schema), "column string, role string")


def clean_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per strike report."""
    return cleaned_reports(spark, tables_dir)


CLEAN_TABLE_SQL = Q.cleaned_select("strike_reports")
