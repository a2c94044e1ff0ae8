"""Metric jobs over the exported score tables of a training run.

Level 1 is the per-model out-of-fold scores of ``base_scores``, level 2 the two
meta-model scores of ``meta_scores`` and level 3 their equal-weight blend. All jobs
read only those tables, so they need no model fit.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stackwise import config
from stackwise.operators import metrics as M
from stackwise.plans import sqltext as Q
from stackwise.session import new_output_dir
from stackwise.sources.tables import read_table
from stackwise.sources import run_files

L1, L2 = config.LEVEL1_GRID, config.UPPER_GRID


def level1_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Level-1 out-of-fold scores as ``(INDEX_NR, fold, label, model, score, level)``."""
    base = read_table(spark, tables_dir, "base_scores")
    return M.long_scores(base, M.score_columns(base)).withColumn("level", F.lit(1))


def level2_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    meta = read_table(spark, tables_dir, "meta_scores")
    return M.long_scores(meta, config.LEVEL2_MODELS).withColumn("level", F.lit(2))


def blended(meta: DataFrame, weights: dict[str, float] = config.BLEND_WEIGHTS) -> DataFrame:
    """Add the weighted blend of the level-2 scores; weights are not renormalised."""
    missing = [m for m in weights if m not in meta.columns]
    if missing:
        raise ValueError(f"blend models absent from the score table: {missing}")
    expr = None
    for model, w in weights.items():
        term = F.lit(float(w)) * F.col(model)
        expr = term if expr is None else expr + term
    return meta.withColumn(config.BLEND_MODEL, expr)


def level3_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    meta = blended(read_table(spark, tables_dir, "meta_scores"))
    return meta.select(
        "INDEX_NR", "fold", "label", F.lit(config.BLEND_MODEL).alias("model"),
        F.col(config.BLEND_MODEL).alias("score"), F.lit(3).alias("level"),
    )


def _compact(long: DataFrame) -> DataFrame:
    """One row per (level, model, fold, distinct score) with class counts; every metric reads this."""
    return M.score_counts(long, ["level", "model", "fold"])


def level1_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compact(level1_long(spark, tables_dir))


def level2_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compact(level2_long(spark, tables_dir))


def level3_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compact(level3_long(spark, tables_dir))


# Reference SQL fragments: long score tables, grids and balanced accuracy.
_L1_COLS = ", ".join(config.LEVEL1_MODELS)
_L2_COLS = ", ".join(config.LEVEL2_MODELS)
L1_LONG_SQL = (
    f"(SELECT *, 1 AS level FROM (UNPIVOT (SELECT INDEX_NR, fold, label, {_L1_COLS} FROM base_scores) "
    f"ON {_L1_COLS} INTO NAME model VALUE score))"
)
L2_LONG_SQL = (
    f"(SELECT *, 2 AS level FROM (UNPIVOT (SELECT INDEX_NR, fold, label, {_L2_COLS} FROM meta_scores) "
    f"ON {_L2_COLS} INTO NAME model VALUE score))"
)
L3_LONG_SQL = (
    "(SELECT INDEX_NR, fold, label, 'l3_blended' AS model, "
    "0.5::DOUBLE * l2_logistic_baseline + 0.5::DOUBLE * l2_boost_standard AS score, 3 AS level FROM meta_scores)"
)


def _ba_sql(tp: str = "tp", fn: str = "fn", tn: str = "tn", fp: str = "fp") -> str:
    p, n = f"({tp} + {fn})", f"({tn} + {fp})"
    return (
        f"(CASE WHEN {p} > 0 AND {n} > 0 THEN ({tp}::DOUBLE * {n} + {tn}::DOUBLE * {p}) / (2.0::DOUBLE * {p} * {n}) "
        f"WHEN {p} > 0 THEN {tp}::DOUBLE / {p} WHEN {n} > 0 THEN {tn}::DOUBLE / {n} END)"
    )


def _counts_sql(t: str) -> str:
    return (
        f"count_if(label = 1 AND score >= {t}) AS tp, count_if(label = 1 AND score < {t}) AS fn, "
        f"count_if(label = 0 AND score < {t}) AS tn, count_if(label = 0 AND score >= {t}) AS fp"
    )


def _curve_sql(long_sql: str, grid, keys: str = "level, model") -> str:
    return (
        f"(SELECT {keys}, grid_index, threshold, {_ba_sql()} AS balanced_accuracy FROM "
        f"(SELECT {keys}, grid_index, threshold, {_counts_sql('threshold')} FROM {long_sql} l, "
        f"{Q.grid_sql(grid)} g GROUP BY ALL))"
    )


def _best_sql(curve_sql: str, keys: str = "level, model") -> str:
    return (
        f"(SELECT {keys}, threshold AS best_threshold, balanced_accuracy FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY {keys} ORDER BY balanced_accuracy DESC NULLS LAST, grid_index) AS r FROM {curve_sql}) "
        "WHERE r = 1)"
    )


def _ap_sql(long_sql: str, keys: str = "level, model") -> str:
    return (
        f"(SELECT {keys}, sum(pos * cum_tp / cum_n) / nullif(sum(pos), 0) AS average_precision FROM "
        f"(SELECT *, sum(pos) OVER w AS cum_tp, sum(cnt) OVER w AS cum_n FROM "
        f"(SELECT {keys}, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, count(*) AS cnt "
        f"FROM {long_sql} GROUP BY ALL) WINDOW w AS (PARTITION BY {keys} ORDER BY score DESC "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) GROUP BY ALL)"
    )


def _half_sql(long_sql: str, keys: str = "level, model") -> str:
    return (
        f"(SELECT {keys}, count(*) AS n_rows, {_counts_sql('0.5')} FROM {long_sql} GROUP BY ALL)"
    )


def balanced_accuracy(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts and balanced accuracy of each level-1 model at a fixed threshold."""
    c = M.confusion_at(level1_counts(spark, tables_dir), ["model"], threshold)
    return c.select("model", "n_rows", "tp", "fn", "tn", "fp", "balanced_accuracy")


BALANCED_ACCURACY_SQL = (
    f"SELECT model, n_rows, tp, fn, tn, fp, {_ba_sql()} AS balanced_accuracy FROM "
    f"(SELECT model, count(*) AS n_rows, {_counts_sql('0.5')} FROM {L1_LONG_SQL} GROUP BY model)"
)


def average_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average precision of each level-1 model, tied scores as one step."""
    return M.average_precision(level1_counts(spark, tables_dir), ["model"])


AVERAGE_PRECISION_SQL = f"SELECT model, average_precision FROM {_ap_sql(L1_LONG_SQL, 'model')}"


def log_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log loss of every level-1 and level-2 model on clipped scores."""
    long = level1_counts(spark, tables_dir).unionByName(level2_counts(spark, tables_dir))
    return M.log_loss(long, ["level", "model"]).select(F.col("level").cast("int"), "model", "log_loss")


_CLIPPED = "least(greatest(score, 1e-7::DOUBLE), 1.0::DOUBLE - 1e-7::DOUBLE)"
LOG_LOSS_SQL = (
    f"SELECT level::INTEGER AS level, model, avg(-(label::DOUBLE * ln({_CLIPPED}) + (1.0::DOUBLE - label::DOUBLE) "
    f"* ln(1.0::DOUBLE - {_CLIPPED}))) AS log_loss FROM "
    f"(SELECT * FROM {L1_LONG_SQL} UNION ALL SELECT * FROM {L2_LONG_SQL}) GROUP BY ALL"
)


def threshold_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced accuracy at every grid point: 50 points for level 1, 181 for level 2."""
    c1 = M.threshold_curve(level1_counts(spark, tables_dir), ["level", "model"], L1)
    c2 = M.threshold_curve(level2_counts(spark, tables_dir), ["level", "model"], L2)
    cols = [F.col("level").cast("int"), "model", "grid_index", "threshold", "balanced_accuracy"]
    return c1.select(*cols).unionByName(c2.select(*cols))


THRESHOLD_CURVE_SQL = (
    f"SELECT level::INTEGER AS level, model, grid_index, threshold, balanced_accuracy FROM "
    f"(SELECT * FROM {_curve_sql(L1_LONG_SQL, L1)} UNION ALL SELECT * FROM {_curve_sql(L2_LONG_SQL, L2)})"
)


def _best(long: DataFrame, grid, keys=("level", "model")) -> DataFrame:
    return M.best_threshold(M.threshold_curve(long, list(keys), grid), list(keys))


def best_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced-accuracy-maximising threshold of every level-1, level-2 and blended model."""
    b1 = _best(level1_counts(spark, tables_dir), L1)
    upper = level2_counts(spark, tables_dir).unionByName(level3_counts(spark, tables_dir))
    b2 = _best(upper, L2)
    return b1.unionByName(b2).select(F.col("level").cast("int"), "model", "best_threshold", "balanced_accuracy")


BEST_THRESHOLD_SQL = (
    f"SELECT level::INTEGER AS level, model, best_threshold, balanced_accuracy FROM ("
    f"SELECT * FROM {_best_sql(_curve_sql(L1_LONG_SQL, L1))} UNION ALL "
    f"SELECT * FROM {_best_sql(_curve_sql(f'(SELECT * FROM {L2_LONG_SQL} UNION ALL SELECT * FROM {L3_LONG_SQL})', L2))})"
)


def _fold_report_level1(long1: DataFrame) -> DataFrame:
    keys = ["level", "model", "fold"]
    best = _best(long1, L1, keys)
    ap = M.average_precision(long1, keys)
    n = long1.groupBy(*keys).agg(F.sum(F.col("_pos") + F.col("_neg")).alias("n_rows"))
    return n.join(best, keys).join(ap, keys)


def _fold_report_level2(long2: DataFrame) -> DataFrame:
    keys = ["level", "model", "fold"]
    half = M.confusion_at(long2, keys, 0.5)
    return half.select(
        *keys, "n_rows", F.lit(None).cast("double").alias("best_threshold"), "balanced_accuracy",
        F.lit(None).cast("double").alias("average_precision"),
    )


def fold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model and validation fold: the fold's best threshold and balanced accuracy and its
    average precision (level 1), or balanced accuracy at 0.5 (level 2)."""
    cols = [F.col("level").cast("int"), "model", F.col("fold").cast("int"), "n_rows", "best_threshold",
            "balanced_accuracy", "average_precision"]
    r1 = _fold_report_level1(level1_counts(spark, tables_dir)).select(*cols)
    r2 = _fold_report_level2(level2_counts(spark, tables_dir)).select(*cols)
    return r1.unionByName(r2)


_FOLD_KEYS = "level, model, fold"
FOLD_REPORT_SQL = (
    f"SELECT level::INTEGER AS level, model, fold::INTEGER AS fold, n_rows, best_threshold, balanced_accuracy, "
    f"average_precision FROM (SELECT level, model, fold, count(*) AS n_rows FROM {L1_LONG_SQL} GROUP BY ALL) n "
    f"JOIN {_best_sql(_curve_sql(L1_LONG_SQL, L1, _FOLD_KEYS), _FOLD_KEYS)} b USING (level, model, fold) "
    f"JOIN {_ap_sql(L1_LONG_SQL, _FOLD_KEYS)} a USING (level, model, fold) "
    f"UNION ALL SELECT level::INTEGER, model, fold::INTEGER, n_rows, NULL::DOUBLE, {_ba_sql()}, NULL::DOUBLE "
    f"FROM {_half_sql(L2_LONG_SQL, _FOLD_KEYS)}"
)


def cv_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model: means of the fold metrics, and the pooled out-of-fold best threshold and metrics."""
    long1 = level1_counts(spark, tables_dir).cache()
    long2 = level2_counts(spark, tables_dir).cache()
    keys = ["level", "model"]
    f1 = _fold_report_level1(long1).groupBy(*keys).agg(
        F.avg("balanced_accuracy").alias("mean_fold_balanced_accuracy"),
        F.avg("average_precision").alias("mean_fold_average_precision"),
    )
    p1 = (
        _best(long1, L1)
        .withColumnRenamed("best_threshold", "oof_best_threshold")
        .withColumnRenamed("balanced_accuracy", "oof_balanced_accuracy")
        .join(M.average_precision(long1, keys).withColumnRenamed("average_precision", "oof_average_precision"), keys)
        .withColumn("oof_balanced_accuracy_half", F.lit(None).cast("double"))
    )
    f2 = _fold_report_level2(long2).groupBy(*keys).agg(
        F.avg("balanced_accuracy").alias("mean_fold_balanced_accuracy"),
        F.lit(None).cast("double").alias("mean_fold_average_precision"),
    )
    p2 = (
        _best(long2, L2)
        .withColumnRenamed("best_threshold", "oof_best_threshold")
        .withColumnRenamed("balanced_accuracy", "oof_balanced_accuracy")
        .join(
            M.confusion_at(long2, keys, 0.5).select(*keys, F.col("balanced_accuracy").alias("oof_balanced_accuracy_half")),
            keys,
        )
        .withColumn("oof_average_precision", F.lit(None).cast("double"))
    )
    cols = [F.col("level").cast("int"), "model", "mean_fold_balanced_accuracy", "mean_fold_average_precision",
            "oof_best_threshold", "oof_balanced_accuracy", "oof_balanced_accuracy_half", "oof_average_precision"]
    return f1.join(p1, keys).select(*cols).unionByName(f2.join(p2, keys).select(*cols))


CV_SUMMARY_SQL = (
    "WITH fr AS (" + FOLD_REPORT_SQL + ") "
    "SELECT level::INTEGER AS level, model, avg(fr.balanced_accuracy) AS mean_fold_balanced_accuracy, "
    "avg(fr.average_precision) AS mean_fold_average_precision, any_value(b.best_threshold) AS oof_best_threshold, "
    "any_value(b.balanced_accuracy) AS oof_balanced_accuracy, any_value(h.ba_half) AS oof_balanced_accuracy_half, "
    "any_value(a.average_precision) AS oof_average_precision FROM fr "
    f"JOIN (SELECT * FROM {_best_sql(_curve_sql(L1_LONG_SQL, L1))} UNION ALL SELECT * FROM {_best_sql(_curve_sql(L2_LONG_SQL, L2))}) b "
    "USING (level, model) "
    f"LEFT JOIN {_ap_sql(L1_LONG_SQL)} a USING (level, model) "
    f"LEFT JOIN (SELECT level, model, {_ba_sql()} AS ba_half FROM {_half_sql(L2_LONG_SQL)}) h USING (level, model) "
    "GROUP BY level, model"
)


def blend_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The blend beside each meta-model: balanced accuracy at 0.5 and at its best threshold, and
    average precision. The threshold is scored on the rows that chose it, so the best figure is
    optimistic."""
    long = level2_counts(spark, tables_dir).unionByName(level3_counts(spark, tables_dir))
    keys = ["model"]
    half = M.confusion_at(long, keys, 0.5).select("model", F.col("balanced_accuracy").alias("balanced_accuracy_half"))
    best = _best(long, L2, keys).withColumnRenamed("balanced_accuracy", "balanced_accuracy_best")
    ap = M.average_precision(long, keys)
    return half.join(best, keys).join(ap, keys).select(
        "model", "balanced_accuracy_half", "best_threshold", "balanced_accuracy_best", "average_precision"
    )


_UPPER_LONG = f"(SELECT * FROM {L2_LONG_SQL} UNION ALL SELECT * FROM {L3_LONG_SQL})"
BLEND_REPORT_SQL = (
    f"SELECT model, h.ba AS balanced_accuracy_half, b.best_threshold, b.balanced_accuracy AS balanced_accuracy_best, "
    f"a.average_precision FROM (SELECT model, {_ba_sql()} AS ba FROM {_half_sql(_UPPER_LONG, 'model')}) h "
    f"JOIN {_best_sql(_curve_sql(_UPPER_LONG, L2, 'model'), 'model')} b USING (model) "
    f"JOIN {_ap_sql(_UPPER_LONG, 'model')} a USING (model)"
)


def leaderboard(spark: SparkSession, tables_dir: str, n: int | None = 20) -> DataFrame:
    """Level-1 models by pooled out-of-fold balanced accuracy at their best threshold, top ``n``."""
    best = _best(level1_counts(spark, tables_dir), L1, ["model"])
    w = Window.orderBy(F.col("balanced_accuracy").desc(), F.col("model"))
    ranked = best.withColumn("rank", F.row_number().over(w).cast("int"))
    if n is not None:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked.select(
        "rank", "model", F.col("balanced_accuracy").alias("oof_balanced_accuracy"),
        F.col("best_threshold").alias("oof_best_threshold"),
    )


LEADERBOARD_SQL = (
    "SELECT rank::INTEGER AS rank, model, balanced_accuracy AS oof_balanced_accuracy, best_threshold AS oof_best_threshold "
    f"FROM (SELECT *, row_number() OVER (ORDER BY balanced_accuracy DESC, model) AS rank FROM "
    f"{_best_sql(_curve_sql(L1_LONG_SQL, L1, 'model'), 'model')}) WHERE rank <= 20"
)


def stacking_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best level-2 minus best level-1 balanced accuracy, each rounded to 4 places first."""
    b1 = _best(level1_counts(spark, tables_dir), L1, ["model"])
    b2 = _best(level2_counts(spark, tables_dir), L2, ["model"])

    def top(df: DataFrame, prefix: str) -> DataFrame:
        scored = df.withColumn("_s", F.bround("balanced_accuracy", 4))
        w = Window.orderBy(F.col("_s").desc(), F.col("model"))
        return scored.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
            F.col("model").alias(f"best_{prefix}_model"), F.col("_s").alias(f"best_{prefix}_score"), F.lit(1).alias("_k")
        )

    joined = top(b1, "level1").join(top(b2, "level2"), "_k")
    return joined.select(
        "best_level1_model", "best_level1_score", "best_level2_model", "best_level2_score",
        (F.col("best_level2_score") - F.col("best_level1_score")).alias("gain"),
    )


STACKING_GAIN_SQL = (
    "WITH b1 AS (SELECT model, round_even(balanced_accuracy, 4) AS s FROM "
    f"{_best_sql(_curve_sql(L1_LONG_SQL, L1, 'model'), 'model')} ORDER BY s DESC, model LIMIT 1), "
    "b2 AS (SELECT model, round_even(balanced_accuracy, 4) AS s FROM "
    f"{_best_sql(_curve_sql(L2_LONG_SQL, L2, 'model'), 'model')} ORDER BY s DESC, model LIMIT 1) "
    "SELECT b1.model AS best_level1_model, b1.s AS best_level1_score, b2.model AS best_level2_model, "
    "b2.s AS best_level2_score, b2.s - b1.s AS gain FROM b1, b2"
)


def prediction_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per level-1 model over the holdout scores: mean, spread, votes for damage and id range."""
    hold = read_table(spark, tables_dir, "holdout_scores")
    long = M.long_scores(hold, M.score_columns(hold), keep=("INDEX_NR",))
    agg = long.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("score").alias("mean_score"),
        F.stddev_pop("score").alias("std_score"),
        F.count_if(F.col("score") >= 0.5).alias("n_positive"),
        F.count_if(~(F.col("score") >= 0.5)).alias("n_negative"),
        F.min("INDEX_NR").alias("min_index_nr"),
        F.max("INDEX_NR").alias("max_index_nr"),
    )
    return agg.select(
        "model", "n_rows", "mean_score", "std_score", "n_positive", "n_negative",
        (F.col("n_positive") / F.col("n_rows")).alias("positive_rate"), "min_index_nr", "max_index_nr",
    )


PREDICTION_SUMMARY_SQL = (
    "SELECT model, count(*) AS n_rows, avg(score) AS mean_score, stddev_pop(score) AS std_score, "
    "count_if(score >= 0.5) AS n_positive, count_if(NOT score >= 0.5) AS n_negative, "
    "count_if(score >= 0.5) / count(*) AS positive_rate, min(INDEX_NR) AS min_index_nr, max(INDEX_NR) AS max_index_nr "
    f"FROM (UNPIVOT (SELECT INDEX_NR, {_L1_COLS} FROM holdout_scores) ON {_L1_COLS} INTO NAME model VALUE score) "
    "GROUP BY model"
)


def metric_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pooled out-of-fold metrics per level and model."""
    keys = ["level", "model"]
    long1 = level1_counts(spark, tables_dir).cache()
    upper = level2_counts(spark, tables_dir).unionByName(level3_counts(spark, tables_dir)).cache()
    parts = []
    for long, grid, with_half in ((long1, L1, False), (upper, L2, True)):
        best = _best(long, grid, keys).withColumnRenamed("balanced_accuracy", "balanced_accuracy_best")
        half = M.confusion_at(long, keys, 0.5).select(
            *keys, "n_rows",
            (F.col("balanced_accuracy") if with_half else F.lit(None).cast("double")).alias("balanced_accuracy_half"),
        )
        parts.append(
            half.join(best, keys).join(M.average_precision(long, keys), keys).join(M.log_loss(long, keys), keys)
        )
    cols = [F.col("level").cast("int"), "model", "n_rows", "best_threshold", "balanced_accuracy_best",
            "balanced_accuracy_half", "average_precision", "log_loss"]
    return parts[0].select(*cols).unionByName(parts[1].select(*cols))


def write_metric_reports(reports: DataFrame, out_dir: str) -> list[str]:
    """Write one JSON report per level (``level_<n>.json``, keyed by model); returns the paths.

    The report rows are a few per model, so they are gathered on the driver to write
    the small report files.
    """
    rows = [r.asDict() for r in reports.orderBy("level", "model").collect()]
    paths = []
    for level in sorted({r["level"] for r in rows}):
        report = {r["model"]: {k: v for k, v in r.items() if k not in ("level", "model")} for r in rows if r["level"] == level}
        path = os.path.join(out_dir, f"level_{level}.json")
        run_files.write_json(path, report, indent=2, sort_keys=True)
        paths.append(path)
    return paths


def metrics_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the pooled metric reports of levels 1 to 3 as JSON and return their rows."""
    reports = metric_reports(spark, tables_dir).cache()
    write_metric_reports(reports, out_dir or new_output_dir(spark, "metrics"))
    return reports


_UPPER_BEST = _best_sql(_curve_sql(_UPPER_LONG, L2))
METRICS_EXPORT_SQL = (
    f"SELECT level::INTEGER AS level, model, h.n_rows, b.best_threshold, b.balanced_accuracy AS balanced_accuracy_best, "
    f"CASE WHEN level = 1 THEN NULL ELSE {_ba_sql()} END AS balanced_accuracy_half, a.average_precision, ll.log_loss "
    f"FROM (SELECT * FROM {_half_sql(L1_LONG_SQL)} UNION ALL SELECT * FROM {_half_sql(_UPPER_LONG)}) h "
    f"JOIN (SELECT * FROM {_best_sql(_curve_sql(L1_LONG_SQL, L1))} UNION ALL SELECT * FROM {_UPPER_BEST}) b USING (level, model) "
    f"JOIN (SELECT * FROM {_ap_sql(L1_LONG_SQL)} UNION ALL SELECT * FROM {_ap_sql(_UPPER_LONG)}) a USING (level, model) "
    f"JOIN (SELECT level, model, avg(-(label::DOUBLE * ln({_CLIPPED}) + (1.0::DOUBLE - label::DOUBLE) * ln(1.0::DOUBLE - {_CLIPPED}))) "
    f"AS log_loss FROM (SELECT * FROM {L1_LONG_SQL} UNION ALL SELECT * FROM {_UPPER_LONG}) GROUP BY ALL) ll USING (level, model)"
)


def model_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of every level-1 model's out-of-fold scores (ties count one half)."""
    return M.roc_auc(level1_counts(spark, tables_dir), ["model"]).select("model", "auc")


MODEL_AUC_SQL = (
    "SELECT model, sum(pos * (cum_neg - neg * 0.5)) / (sum(pos)::DOUBLE * sum(neg)) AS auc FROM "
    "(SELECT *, sum(neg) OVER (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg "
    "FROM (SELECT model, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos, sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg "
    f"FROM {L1_LONG_SQL} GROUP BY ALL)) GROUP BY model"
)


def run_reports(long: DataFrame, level: int) -> tuple[DataFrame, DataFrame]:
    """Per-fold and pooled reports of a run's out-of-fold scores ``(model, fold, label, score)``.

    Level 1 uses the 50-point grid, higher levels the 181-point grid; each report gives
    the best threshold, balanced accuracy there, balanced accuracy at 0.5, average
    precision and log loss.
    """
    grid = L1 if level == 1 else L2
    counts = M.score_counts(long.withColumn("level", F.lit(level)), ["level", "model", "fold"]).cache()
    out = []
    for keys in (["level", "model", "fold"], ["level", "model"]):
        best = _best(counts, grid, keys).withColumnRenamed("balanced_accuracy", "balanced_accuracy_best")
        half = M.confusion_at(counts, keys, 0.5).select(*keys, "n_rows", F.col("balanced_accuracy").alias("balanced_accuracy_half"))
        out.append(half.join(best, keys).join(M.average_precision(counts, keys), keys).join(M.log_loss(counts, keys), keys))
    return out[0], out[1]


def write_run_reports(long: DataFrame, level: int, out_dir: str) -> None:
    """Write ``fold_report.json`` and ``pooled_report.json`` of one level into ``out_dir``."""
    per_fold, pooled = run_reports(long, level)
    for name, table in (("fold_report", per_fold), ("pooled_report", pooled)):
        rows = [r.asDict() for r in table.orderBy(*[c for c in ("model", "fold") if c in table.columns]).collect()]
        run_files.write_json(os.path.join(out_dir, f"{name}.json"), rows, indent=1, sort_keys=True)
