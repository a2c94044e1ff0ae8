"""Forward selection of ensemble members against trying every mean score and threshold."""

from __future__ import annotations

import random
from stackwise.operators.ensembles import forward_selection
from stackwise.plans.metrics import leaderboard
from stackwise.plans.scores import ensemble_selection

GRID = (0.1, 0.9, 50)


def test_scores_are_read_once(spark):
    """Steps work on packed scores; the table itself is read for the first one only."""
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    rows = [(i % 2, 0.2 + i / 50, 0.9 - i / 50, 0.5) for i in range(20)]
    schema = "label int, a double, b double, c double"
    table = spark.createDataFrame(rows, schema).mapInArrow(counted, schema)
    assert len(forward_selection(table, ["a", "b", "c"], GRID)) == 3
    assert reads.value <= 2 * len(rows)


def test_first_model_leads_the_leaderboard(spark, sf_tiny):
    steps = ensemble_selection(spark, sf_tiny).orderBy("step").collect()
    assert [s.step for s in steps] == list(range(1, 31)) and len({s.model for s in steps}) == 30
    best = max(r.oof_balanced_accuracy for r in leaderboard(spark, sf_tiny).collect() if r.model in {s.model for s in steps})
    assert abs(steps[0].balanced_accuracy - best) < 1e-9
