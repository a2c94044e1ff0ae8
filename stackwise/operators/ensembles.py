"""Which models carry an averaged ensemble."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stackwise.functions.grids import Grid, grid_points
from stackwise.session import work_dir

#: Scores are added as whole numbers of this unit, so that sums and roundings are exact.
UNITS = 10**12
PLACES = 10**6


def _best_point(counts: dict[tuple[int, int], int], points: int) -> tuple[Fraction, int]:
    """The highest balanced accuracy over the grid and the lowest grid point that reaches it."""
    totals = [sum(n for (_, y), n in counts.items() if y == label) for label in (0, 1)]
    hits = [counts.get((-1, 0), 0), totals[1] - counts.get((-1, 1), 0)]
    best = (Fraction(-1), 0)
    for i in range(points):
        recalls = [Fraction(h, t) for h, t in zip(hits, totals) if t]
        worth = sum(recalls) / len(recalls)
        if worth > best[0]:
            best = (worth, i)
        hits[0] += counts.get((i, 0), 0)
        hits[1] -= counts.get((i, 1), 0)
    return best


def _least_sums(grid: Grid, members: int) -> np.ndarray:
    """For each threshold, the least sum of ``members`` scores whose rounded mean reaches it."""
    least = []
    for t in grid_points(grid):
        place = math.floor(t * PLACES) - 1
        while place / PLACES < t:
            place += 1
        least.append(-((1 - 2 * place) * members * (UNITS // PLACES) // 2))
    return np.array(least)


def _packed(models: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row for each label: the scores, model by model."""
    for batch in batches:
        y = batch["label"].to_numpy()
        scores = np.stack([np.floor(batch[m].to_numpy() * UNITS + 0.5) for m in models]).astype(np.int64)
        for label in np.unique(y).tolist():
            yield pa.RecordBatch.from_pydict({"label": [label], "scores": [scores[:, y == label].tobytes()]})


def _count_trials(n_models: int, chosen: list[int], least: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows by trial model, label and highest threshold reached (-1: none)."""
    size = len(least) + 1
    left = [m for m in range(n_models) if m not in chosen]
    counts: dict[int, np.ndarray] = {}
    for batch in batches:
        for label, scores in zip(batch["label"].to_pylist(), batch["scores"]):
            x = np.frombuffer(scores.as_buffer(), np.int64).reshape(n_models, -1)
            before = x[chosen].sum(axis=0)
            table = counts.setdefault(label, np.zeros((n_models, size), np.int64))
            for m in left:
                table[m] += np.bincount(np.searchsorted(least, before + x[m], side="right"), minlength=size)
    for label, table in counts.items():
        model, reached = np.nonzero(table)
        yield pa.RecordBatch.from_arrays(
            [pa.array(model), pa.array(reached - 1), pa.array(np.full(len(model), label)), pa.array(table[model, reached])],
            names=["model", "bin", "label", "n"],
        )


def forward_selection(scores: DataFrame, models: Sequence[str], grid: Grid) -> list[tuple[int, str, float, float]]:
    """(step, model, balanced accuracy, threshold): the model that helps the mean score most, one at a time.

    The scores are read once and kept as packed whole numbers. Every step is one pass over these that
    tries all models left and counts labels per threshold within each task; only these counts are
    shuffled and reach the driver. Mean scores are rounded half up to six places.
    Equal worths go to the first name, then the lowest threshold. Rows without a label or with a
    missing score are left out; without any row there is no step.
    """
    work_dir(scores.sparkSession)
    models = list(models)
    rows = scores.dropna(subset=["label", *models]).select(
        F.col("label").cast("int").alias("label"), *[F.col(m).cast("double").alias(m) for m in models]
    ).mapInArrow(partial(_packed, models), "label long, scores binary").checkpoint()
    chosen: list[str] = []
    steps = []
    while len(chosen) < len(models):
        trial = partial(_count_trials, len(models), [models.index(m) for m in chosen], _least_sums(grid, len(chosen) + 1))
        counts: dict[str, dict[tuple[int, int], int]] = {}
        for r in (
            rows.mapInArrow(trial, "model long, bin long, label long, n long")
            .groupBy("model", "bin", "label").agg(F.sum("n").alias("n")).collect()
        ):
            counts.setdefault(models[r["model"]], {})[r["bin"], r["label"]] = r["n"]
        if not counts:
            break
        worths = {m: _best_point(c, grid[2]) for m, c in counts.items()}
        model = min(worths, key=lambda m: (-worths[m][0], m))
        chosen.append(model)
        steps.append((len(chosen), model, float(worths[model][0]), grid_points(grid)[worths[model][1]]))
    return steps
