"""Jobs that watch a model in use: where it fails, and how far new reports have drifted."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.functions.ranking import running_sums, unit_bucket
from stackwise.functions.strings import canonical_text
from stackwise.operators import cleaning as C
from stackwise.operators import metrics as M
from stackwise.plans import sqltext as Q
from stackwise.plans.cleaning import cleaned_holdout, cleaned_reports, labelled_reports
from stackwise.plans.metrics import blended
from stackwise.session import work_dir
from stackwise.sources.tables import read_table

ID = config.ID_COL

# Measured quantities with too many values to slice by.
UNSLICED = ["HEIGHT", "SPEED", "DISTANCE"]


def _fields(cleaned: DataFrame) -> list[str]:
    """The feature columns of a cleaned table, without timestamps."""
    left_out = (C.ROLE_ID, C.ROLE_LABEL, C.ROLE_TIME)
    return [c for c, role in C.column_roles(cleaned.schema) if role not in left_out]


def _field_texts(cleaned: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """(*keep, column, value): each field as text, as stored."""
    types = dict(cleaned.dtypes)
    return cleaned.select(*keep, *[canonical_text(c, types[c]).alias(c) for c in fields]).unpivot(keep, fields, "column", "value")


def _field_values(cleaned: DataFrame, fields: list[str], keep: list[str]) -> DataFrame:
    """(*keep, column, value): each field as text with one spelling for missing values."""
    return _field_texts(cleaned, fields, keep).withColumn("value", C.normalize_missing("value"))


def error_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missed damage and false alarms of the blended score for every value of every report field,
    at the one threshold that is best over all records."""
    scores = blended(read_table(spark, tables_dir, "meta_scores")).select(ID, "label", F.col(config.BLEND_MODEL).alias("score"))
    curve = M.threshold_curve(scores.withColumn("model", F.lit(config.BLEND_MODEL)), ["model"], config.UPPER_GRID)
    threshold = M.best_threshold(curve, ["model"]).first()["best_threshold"]
    judged = scores.select(ID, "label", (F.col("score") >= threshold).alias("predicted"))
    cleaned = cleaned_reports(spark, tables_dir)
    fields = [c for c in _fields(cleaned) if c not in UNSLICED]
    values = _field_values(cleaned.join(judged, ID), fields, ["label", "predicted"])
    slices = values.groupBy("column", "value").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("label") == 1).alias("damaged"),
        F.count_if((F.col("label") == 1) & ~F.col("predicted")).alias("missed"),
        F.count_if((F.col("label") == 0) & F.col("predicted")).alias("false_alarms"),
    )
    return slices.withColumns({
        "recall": 1 - F.try_divide(F.col("missed"), F.col("damaged")),
        "specificity": 1 - F.try_divide(F.col("false_alarms"), F.col("records") - F.col("damaged")),
    })


def _values_sql(table: str, fields: list[str]) -> str:
    numbers = {*Q.CLEANED_NUMERIC, "AMO", "EMO"}
    return " UNION ALL ".join(
        f"SELECT INDEX_NR, {Q.quote(c)} AS \"column\", {Q.normalize_missing(Q.canonical_double(c) if c in numbers else c)} AS value FROM {table}"
        for c in fields
    )


_FIELDS = [*Q.CLEANED_CATEGORICAL, *config.TARGET_ENCODED, *Q.CLEANED_NUMERIC]

ERROR_SLICES_SQL = f"""
WITH {Q.CLEANED_REPORTS_CTE},
s AS (SELECT INDEX_NR, label, 0.5::DOUBLE * l2_logistic_baseline + 0.5::DOUBLE * l2_boost_standard AS score FROM meta_scores),
t AS (SELECT threshold FROM s, {Q.grid_sql(config.UPPER_GRID)} GROUP BY threshold
  ORDER BY count_if(label = 1 AND score >= threshold) * (SELECT count_if(label = 0) FROM s)
    + count_if(label = 0 AND score < threshold) * (SELECT count_if(label = 1) FROM s) DESC, threshold LIMIT 1),
j AS (SELECT INDEX_NR, label, score >= threshold AS hit FROM s, t),
g AS (SELECT "column", value, count(*) AS records, count_if(label = 1) AS damaged, count_if(label = 1 AND NOT hit) AS missed,
  count_if(label = 0 AND hit) AS false_alarms
  FROM ({_values_sql('cleaned', [c for c in _FIELDS if c not in UNSLICED])}) JOIN j USING (INDEX_NR) GROUP BY ALL)
SELECT *, 1 - missed / nullif(damaged, 0) AS recall, 1 - false_alarms / nullif(records - damaged, 0) AS specificity FROM g
"""


def holdout_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each field of the new reports lies from the reports the models learnt from.

    ``drift`` is the largest gap between the cumulative shares of a measured quantity, and
    half the summed difference of the shares of all values for any other field. The reports are
    read once, to count their distinct values; all else works on these counts.
    """
    work_dir(spark)
    train, new = labelled_reports(spark, tables_dir), cleaned_holdout(spark, tables_dir)
    fields = _fields(train)
    measured = C.columns_with_role(train.schema, C.ROLE_NUMERIC)
    side = lambda rows, is_new: _field_texts(rows.withColumn("is_new", F.lit(is_new)), fields, ["is_new"])
    values = side(train, False).unionByName(side(new, True)).groupBy("column", "value").agg(
        F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
    ).groupBy("column", C.normalize_missing("value").alias("value")).agg(F.sum("old").alias("old"), F.sum("new").alias("new")).checkpoint()
    missing = F.col("value") == config.MISSING_TOKEN
    total = values.groupBy("column").agg(
        F.sum("old").alias("all_old"), F.sum("new").alias("all_new"),
        F.coalesce(F.sum(F.when(missing, F.col("old"))), F.lit(0)).alias("no_old"),
        F.coalesce(F.sum(F.when(missing, F.col("new"))), F.lit(0)).alias("no_new"),
        F.coalesce(F.sum(F.when(~missing & (F.col("old") == 0), F.col("new"))), F.lit(0)).alias("unseen"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    moved = values.join(total.select("column", "all_old", "all_new"), "column").groupBy("column").agg(
        (F.sum(F.abs(share("old", "all_old") - share("new", "all_new"))) / 2).alias("moved")
    )
    numbers = values.where(F.col("column").isin(measured) & ~missing).withColumn("number", F.col("value").cast("double"))
    # The arc tangent keeps the order of all numbers within the unit range that buckets need.
    place = unit_bucket(F.atan(F.col("number") / 1000) / math.pi + 0.5)
    upto = running_sums(numbers, ["column"], place, [F.col("number")], {"upto_old": F.col("old"), "upto_new": F.col("new")})
    known = total.select("column", (F.col("all_old") - F.col("no_old")).alias("k_old"), (F.col("all_new") - F.col("no_new")).alias("k_new"))
    gaps = upto.join(known, "column").groupBy("column").agg(
        F.max(F.abs(F.try_divide("upto_old", "k_old") - F.try_divide("upto_new", "k_new"))).alias("gap")
    )
    return total.join(moved, "column").join(gaps, "column", "left").select(
        "column",
        F.try_divide("no_old", "all_old").alias("train_missing"),
        F.try_divide("no_new", "all_new").alias("new_missing"),
        F.try_divide("unseen", "all_new").alias("unseen"),
        F.when(F.col("column").isin(measured), F.col("gap")).otherwise(F.col("moved")).alias("drift"),
    )


HOLDOUT_DRIFT_SQL = f"""
WITH {Q.LABELLED_CTE}, fresh AS ({Q.cleaned_select('strike_holdout', with_label=False)}),
v AS (SELECT "column", value, value = {Q.quote(config.MISSING_TOKEN)} AS gone, sum(o) AS o, sum(n) AS n FROM (
  SELECT *, 1 AS o, 0 AS n FROM ({_values_sql('labelled', _FIELDS)}) UNION ALL
  SELECT *, 0 AS o, 1 AS n FROM ({_values_sql('fresh', _FIELDS)})) GROUP BY ALL),
k AS (SELECT "column", value, sum(o) OVER upto / sum(o) OVER whole AS fo, sum(n) OVER upto / sum(n) OVER whole AS fn
  FROM v WHERE NOT gone AND "column" IN ({Q.str_list(Q.CLEANED_NUMERIC)})
  WINDOW upto AS (PARTITION BY "column" ORDER BY value::DOUBLE), whole AS (PARTITION BY "column")),
gaps AS (SELECT "column", max(abs(fo - fn)) AS gap FROM k GROUP BY ALL),
w AS (SELECT *, sum(o) OVER (PARTITION BY "column") AS ao, sum(n) OVER (PARTITION BY "column") AS an FROM v)
SELECT "column", coalesce(sum(o) FILTER (gone), 0) / any_value(ao) AS train_missing, coalesce(sum(n) FILTER (gone), 0) / any_value(an) AS new_missing,
  coalesce(sum(n) FILTER (NOT gone AND o = 0), 0) / any_value(an) AS unseen,
  CASE WHEN "column" IN ({Q.str_list(Q.CLEANED_NUMERIC)}) THEN any_value(gap) ELSE sum(abs(o / ao - n / an)) / 2 END AS drift
FROM w LEFT JOIN gaps USING ("column") GROUP BY "column"
"""
