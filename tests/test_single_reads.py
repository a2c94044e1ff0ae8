"""Jobs that use their tables several times read them once and go on from what they kept."""

from __future__ import annotations

from stackwise.plans.encoding import target_encode_oof
from stackwise.plans.monitoring import holdout_drift


def test_drift_works_on_counted_values(spark, sf_tiny):
    drift = holdout_drift(spark, sf_tiny)
    assert drift.inputFiles() == [] and drift.count() == 39


def test_fold_encodings_work_on_kept_records(spark, sf_tiny):
    assert target_encode_oof(spark, sf_tiny).inputFiles() == []
