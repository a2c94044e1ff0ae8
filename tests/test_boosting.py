"""Scores after each boosting round against models grown to that round only."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from stackwise.operators.boosting import round_margins


def test_rounds_equal_shorter_models(spark):
    rng = random.Random(2)
    rows = []
    for i in range(300):
        x, kind = rng.random(), rng.randrange(5)
        rows.append((i, Vectors.dense(x, kind, 0.0), int(x + 0.3 * (kind in (1, 4)) + 0.2 * rng.random() > 0.7)))
    raw = spark.createDataFrame(rows, ["id", "raw", "label"])
    data = VectorIndexer(inputCol="raw", outputCol="features", maxCategories=5).fit(raw).transform(raw).repartition(2, "id").cache()
    booster = GBTClassifier(maxIter=5, maxDepth=3, seed=4)
    model = booster.fit(data)
    found = {r.id: r.m for r in data.select("id", round_margins(model, data).alias("m")).collect()}
    assert len(found) == 300
    for rounds in (1, 3, 5):
        shorter = booster.copy({booster.maxIter: rounds}).fit(data)
        for r in shorter.transform(data).select("id", "rawPrediction").collect():
            assert found[r.id][rounds - 1] == pytest.approx(r.rawPrediction[1], abs=1e-9)
    assert data.where("id < 0").select(round_margins(model, data)).count() == 0
