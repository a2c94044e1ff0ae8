"""Calibrated scores against a plain pool-adjacent-violators fit."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from stackwise.plans.calibration import calibrate_scores


def _slow_fit(rows: list[tuple[float, int]]) -> tuple[list[float], list[float]]:
    labels = defaultdict(list)
    for score, label in rows:
        labels[score].append(label)
    pools: list[list] = []
    for score in sorted(labels):
        pools.append([sum(labels[score]), len(labels[score]), [score]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, count, scores = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + scores]
    return [s for p in pools for s in p[2]], [p[0] / p[1] for p in pools for _ in p[2]]


def test_calibration_equals_plain_fit(spark, sf_small, tmp_path):
    found = calibrate_scores(spark, sf_small, out_dir=str(tmp_path / "mapping")).collect()
    assert len(found) == spark.read.parquet(f"{sf_small}/meta_scores.parquet").count()
    for k in {r.fold for r in found}:
        seen, values = _slow_fit([(r.l3_blended, r.label) for r in found if r.fold != k])
        own = [r for r in found if r.fold == k]
        wanted = np.interp([r.l3_blended for r in own], seen, values)
        assert [r.calibrated for r in own] == pytest.approx(wanted, abs=1e-9)
    seen, values = _slow_fit([(r.l3_blended, r.label) for r in found])
    stored = IsotonicRegressionModel.load(str(tmp_path / "mapping"))
    assert stored.predict(0.5) == pytest.approx(np.interp(0.5, seen, values), abs=1e-9)
