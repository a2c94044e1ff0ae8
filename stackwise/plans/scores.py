"""Jobs over a run's score tables: thresholds, the blend, the level-2 matrix and the exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.operators import diagnostics as D
from stackwise.operators import metrics as M
from stackwise.operators.ensembles import forward_selection
from stackwise.plans.metrics import L1_LONG_SQL, blended
from stackwise.session import new_output_dir
from stackwise.sources.exports import write_csv
from stackwise.sources.tables import model_registry_rows, read_table

ID = config.ID_COL


def apply_threshold(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Hard damage prediction of every level-1 score; a score equal to the threshold counts as damage."""
    base = read_table(spark, tables_dir, "base_scores")
    long = M.long_scores(base, M.score_columns(base), keep=(ID,))
    return D.apply_threshold(long, threshold).select(ID, "model", "score", "predicted")


APPLY_THRESHOLD_SQL = (
    f"SELECT INDEX_NR, model, score, (CASE WHEN score >= 0.5 THEN 1 ELSE 0 END)::INTEGER AS predicted FROM {L1_LONG_SQL}"
)


def registry_blend_weights(spark: SparkSession, tables_dir: str) -> dict[str, float]:
    """Blend weights of the level-2 models, in registry order."""
    return {
        r["model_name"]: r["blend_weight"]
        for r in model_registry_rows(spark, tables_dir)
        if r["level"] == 2 and r["blend_weight"] is not None
    }


def weighted_blend(spark: SparkSession, tables_dir: str, weights: dict[str, float] | None = None) -> DataFrame:
    """The level-3 score: weighted sum of the level-2 scores, weights not renormalised."""
    meta = read_table(spark, tables_dir, "meta_scores")
    w = weights if weights is not None else registry_blend_weights(spark, tables_dir)
    return blended(meta, w).select(ID, "fold", "label", config.BLEND_MODEL)


WEIGHTED_BLEND_SQL = (
    "SELECT INDEX_NR, fold, label, 0.5::DOUBLE * l2_logistic_baseline + 0.5::DOUBLE * l2_boost_standard AS l3_blended "
    "FROM meta_scores"
)


def ensemble_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The level-1 models in the order in which they help the average score most, with its best threshold at every step."""
    base = read_table(spark, tables_dir, "base_scores")
    return spark.createDataFrame(
        forward_selection(base, M.score_columns(base), config.LEVEL1_GRID),
        "step int, model string, balanced_accuracy double, best_threshold double",
    )


def level1_model_names(spark: SparkSession, tables_dir: str) -> list[str]:
    return [r["model_name"] for r in model_registry_rows(spark, tables_dir) if r["level"] == 1]


def validated_meta_matrix(scores: DataFrame, models: list[str]) -> DataFrame:
    """One row per record with all level-1 scores; fails if empty, misaligned or incomplete."""
    missing = [m for m in models if m not in scores.columns]
    if missing:
        raise ValueError(f"level-1 score columns absent: {missing}")
    checks = scores.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ID).alias("ids"),
        F.count_if(F.col(ID).isNull()).alias("null_ids"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in ["fold", "label", *models]],
    ).collect()[0]
    if checks["rows"] == 0:
        raise ValueError("the level-2 input is empty")
    if checks["ids"] != checks["rows"] or checks["null_ids"]:
        raise ValueError("record numbers repeat or are NULL in the level-2 input")
    nulls = {c: checks[f"null_{c}"] for c in ["fold", "label", *models] if checks[f"null_{c}"]}
    if nulls:
        raise ValueError(f"NULL scores, folds or labels in the level-2 input: {nulls}")
    return scores.select(ID, "fold", "label", *models)


def meta_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated level-2 input: one row per record, one score column per level-1 model."""
    base = read_table(spark, tables_dir, "base_scores")
    return validated_meta_matrix(base, level1_model_names(spark, tables_dir))


META_FEATURE_MATRIX_SQL = f"SELECT INDEX_NR, fold, label, {', '.join(config.LEVEL1_MODELS)} FROM base_scores"


def check_aligned(left: DataFrame, right: DataFrame, what: str) -> None:
    """Fail when a record number is in one table but not the other (one join aggregate)."""
    j = left.select(F.col(ID).alias("_l")).join(right.select(F.col(ID).alias("_r")), F.col("_l") == F.col("_r"), "full")
    row = j.agg(F.count_if(F.col("_l").isNull()).alias("a"), F.count_if(F.col("_r").isNull()).alias("b")).collect()[0]
    if row["a"] or row["b"]:
        raise ValueError(f"{what}: {row['b']} rows lack a partner on the right, {row['a']} on the left")


def prediction_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the base out-of-fold, base holdout and level-3 out-of-fold score exports; return the first."""
    base = read_table(spark, tables_dir, "base_scores")
    meta = blended(read_table(spark, tables_dir, "meta_scores"))
    check_aligned(base, meta, "base and level-2 score tables")
    base_oof = base.join(meta.select(ID, config.BLEND_MODEL), ID).select(*base.columns, config.BLEND_MODEL)
    out = out_dir or new_output_dir(spark, "scores")
    write_csv(base_oof, os.path.join(out, "base_oof"))
    write_csv(read_table(spark, tables_dir, "holdout_scores"), os.path.join(out, "base_holdout"))
    write_csv(meta, os.path.join(out, "level3_oof"))
    return base_oof


PREDICTION_EXPORT_SQL = (
    "SELECT b.*, 0.5::DOUBLE * m.l2_logistic_baseline + 0.5::DOUBLE * m.l2_boost_standard AS l3_blended "
    "FROM base_scores b JOIN meta_scores m USING (INDEX_NR)"
)


def submission(scores: DataFrame, column: str, threshold: float) -> DataFrame:
    """(INDEX_NR, INDICATED_DAMAGE) in ascending record order."""
    pred = F.when(F.col(column) >= F.lit(threshold), 1).otherwise(0).cast("int")
    return scores.select(ID, pred.alias(config.LABEL_COL)).orderBy(ID)


def submission_export(spark: SparkSession, tables_dir: str, column: str = "gbt_standard_fs1", threshold: float = 0.5,
                      out_dir: str | None = None) -> DataFrame:
    """Write predicted labels of the holdout records as one headed CSV in ascending record order."""
    sub = submission(read_table(spark, tables_dir, "holdout_scores"), column, threshold)
    write_csv(sub, out_dir or new_output_dir(spark, "submission"), single_file=True)
    return sub


SUBMISSION_EXPORT_SQL = (
    "SELECT INDEX_NR, (CASE WHEN gbt_standard_fs1 >= 0.5 THEN 1 ELSE 0 END)::INTEGER AS INDICATED_DAMAGE "
    "FROM holdout_scores ORDER BY INDEX_NR"
)
