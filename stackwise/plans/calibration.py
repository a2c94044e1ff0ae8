"""Blended scores as real damage probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.operators.sampling import fold_values
from stackwise.plans.scores import weighted_blend
from stackwise.session import new_output_dir

ID = config.ID_COL
BLEND = config.BLEND_MODEL


def fit_calibration(rows: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of the blended score with the least squared error to the label.

    Rows of equal score count as one with their mean label, so the fit sees distinct scores only.
    New scores between two seen ones are interpolated, those outside get the nearest value.
    """
    distinct = rows.groupBy(BLEND).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    return IsotonicRegression(featuresCol=BLEND, labelCol="label", weightCol="weight", predictionCol="calibrated").fit(distinct)


def calibrate_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every record's blended score and its damage probability, learnt from the other folds.

    The class weights of the models inflate the blend; the probability does not carry that. The mapping learnt
    from all rows is stored in ``out_dir`` (a new folder by default) as a model that scores new reports.
    """
    blend = weighted_blend(spark, tables_dir).withColumn(BLEND, F.round(BLEND, 7))
    fit_calibration(blend).write().save(out_dir or new_output_dir(spark, "calibration"))
    parts = [
        fit_calibration(blend.where(F.col("fold") != k)).transform(blend.where(F.col("fold") == k))
        for k in fold_values(blend.select("fold"))
    ]
    return reduce(DataFrame.unionByName, parts).select(ID, "fold", "label", BLEND, "calibrated")
