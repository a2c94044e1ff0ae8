"""Classification metrics over long score tables ``(..., model, label, score)``.

Every metric is a grouped aggregate, so one pass serves all models (and folds) at
once, and only metric rows reach the driver. Threshold metrics bin each score onto
the threshold grid and count per bin, so a whole grid costs one aggregate instead of
one pass per threshold. Average precision sums over distinct scores in descending
order with the bucketed running sums of ``functions.ranking``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stackwise import config
from stackwise.functions.grids import Grid, grid_bin, grid_point
from stackwise.functions.ranking import running_sums, unit_bucket


def long_scores(
    df: DataFrame,
    model_cols: Sequence[str],
    keep: Sequence[str] = ("INDEX_NR", "fold", "label"),
) -> DataFrame:
    """Unpivot one score column per model into rows ``(*keep, model, score)``."""
    keep = [c for c in keep if c in df.columns]
    return df.unpivot(keep, list(model_cols), "model", "score")


def score_columns(df: DataFrame, exclude: Sequence[str] = ("INDEX_NR", "fold", "label")) -> list[str]:
    """The double-typed columns of a score table, in table order."""
    skip = set(exclude)
    return [n for n, t in df.dtypes if t == "double" and n not in skip]


def clip_probability(c: Column, eps: float = config.PROBABILITY_CLIP) -> Column:
    """Clip a probability to ``[eps, 1 - eps]``; NULL stays NULL."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(eps)), F.lit(1.0 - eps)))


def balanced_accuracy_expr(tp: Column, fn: Column, tn: Column, fp: Column) -> Column:
    """(TP/P + TN/N) / 2 as one division of exact counts; the present class's recall if one is absent."""
    p = tp + fn
    n = tn + fp
    both = (tp.cast("double") * n + tn.cast("double") * p) / (F.lit(2.0) * p * n)
    return (
        F.when((p > 0) & (n > 0), both)
        .when(p > 0, tp.cast("double") / p)
        .when(n > 0, tn.cast("double") / n)
    )


def score_counts(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compact a long score table to ``(*group_cols, score, _pos, _neg)``: one row per distinct score.

    Every metric here accepts either form, so a job can scan the scores once, compact
    them, and compute all of its metrics from the much smaller table.
    """
    return long.groupBy(*group_cols, "score").agg(
        F.sum(_is_pos()).alias("_pos"), F.sum(_is_neg()).alias("_neg")
    )


def _with_counts(long: DataFrame) -> DataFrame:
    if "_pos" in long.columns:
        return long
    return long.withColumn("_pos", _is_pos()).withColumn("_neg", _is_neg())


def _is_pos(label: str = "label") -> Column:
    return F.when(F.col(label) == 1, 1).otherwise(0).cast("bigint")


def _is_neg(label: str = "label") -> Column:
    return F.when(F.col(label) == 0, 1).otherwise(0).cast("bigint")


def confusion_at(long: DataFrame, group_cols: Sequence[str], threshold: float = config.DEFAULT_THRESHOLD) -> DataFrame:
    """n_rows, tp, fn, tn, fp and balanced accuracy with predicted 1 when score >= threshold."""
    pred = F.col("score") >= F.lit(threshold)
    agg = _with_counts(long).groupBy(*group_cols).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("n_rows"),
        F.sum(F.when(pred, F.col("_pos")).otherwise(0)).alias("tp"),
        F.sum(F.when(~pred, F.col("_pos")).otherwise(0)).alias("fn"),
        F.sum(F.when(~pred, F.col("_neg")).otherwise(0)).alias("tn"),
        F.sum(F.when(pred, F.col("_neg")).otherwise(0)).alias("fp"),
    )
    return agg.withColumn(
        "balanced_accuracy", balanced_accuracy_expr(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp"))
    )


def threshold_curve(long: DataFrame, group_cols: Sequence[str], grid: Grid) -> DataFrame:
    """Confusion counts and balanced accuracy at every grid point, per group.

    Columns: ``*group_cols, grid_index, threshold, tp, fn, tn, fp, balanced_accuracy``.
    """
    g = list(group_cols)
    _, _, n = grid
    counts = (
        _with_counts(long).withColumn("_bin", grid_bin(grid, F.col("score")))
        .groupBy(*g, "_bin")
        .agg(F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg"))
    )
    totals = counts.groupBy(*g).agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    points = totals.select(*g, "_P", "_N", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("grid_index"))
    joined = points.join(
        counts.withColumnRenamed("_bin", "grid_index"), on=[*g, "grid_index"], how="left"
    ).fillna(0, subset=["_pos", "_neg"])
    from_top = Window.partitionBy(*g).orderBy(F.col("grid_index").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    curve = (
        joined.withColumn("tp", F.sum("_pos").over(from_top))
        .withColumn("fp", F.sum("_neg").over(from_top))
        .withColumn("fn", F.col("_P") - F.col("tp"))
        .withColumn("tn", F.col("_N") - F.col("fp"))
        .withColumn("threshold", grid_point(grid, F.col("grid_index")))
    )
    curve = curve.withColumn(
        "balanced_accuracy", balanced_accuracy_expr(F.col("tp"), F.col("fn"), F.col("tn"), F.col("fp"))
    )
    return curve.select(*g, F.col("grid_index").cast("int"), "threshold", "tp", "fn", "tn", "fp", "balanced_accuracy")


def best_threshold(curve: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """The grid point with the highest balanced accuracy per group, the lowest one on ties."""
    w = Window.partitionBy(*group_cols).orderBy(F.col("balanced_accuracy").desc_nulls_last(), F.col("grid_index"))
    return (
        curve.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select(*group_cols, F.col("threshold").alias("best_threshold"), "balanced_accuracy")
    )


def average_precision(long: DataFrame, group_cols: Sequence[str], n_buckets: int = 4096) -> DataFrame:
    """Sum over distinct scores, descending, of recall gain times precision; NULL without positives."""
    g = list(group_cols)
    per_score = _with_counts(long).groupBy(*g, "score").agg(
        F.sum("_pos").alias("_pos"), F.sum(F.col("_pos") + F.col("_neg")).alias("_cnt")
    )
    run = running_sums(
        per_score,
        g,
        unit_bucket(F.col("score"), n_buckets),
        [F.col("score").desc()],
        {"_cum_tp": F.col("_pos"), "_cum_n": F.col("_cnt")},
        descending=True,
    )
    return run.groupBy(*g).agg(
        F.try_divide(F.sum(F.col("_pos") * F.col("_cum_tp") / F.col("_cum_n")), F.sum("_pos")).alias(
            "average_precision"
        )
    )


def log_loss(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unweighted mean of -(y ln p + (1 - y) ln(1 - p)) on clipped scores."""
    p = clip_probability(F.col("score"))
    loss = -(F.col("_pos") * F.log(p) + F.col("_neg") * F.log(F.lit(1.0) - p))
    return _with_counts(long).groupBy(*group_cols).agg(
        (F.sum(loss) / F.sum(F.col("_pos") + F.col("_neg"))).alias("log_loss")
    )


def roc_auc(long: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Area under the ROC curve per group (ties count one half), from per-score counts."""
    g = list(group_cols)
    per_score = _with_counts(long).groupBy(*g, "score").agg(
        F.sum("_pos").alias("_pos"), F.sum("_neg").alias("_neg")
    )
    run = running_sums(
        per_score, g, unit_bucket(F.col("score")), [F.col("score")], {"_cum_neg": F.col("_neg")}
    )
    return run.groupBy(*g).agg(
        F.try_divide(
            F.sum(F.col("_pos") * (F.col("_cum_neg") - F.col("_neg") * 0.5)),
            F.sum("_pos").cast("double") * F.sum("_neg"),
        ).alias("auc")
    )
