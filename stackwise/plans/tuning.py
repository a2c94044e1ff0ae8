"""Tuning jobs: per-round early-stopping curves of the boosters and the optional inner
cross-validated grid search."""

from __future__ import annotations

import itertools
import json
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.functions.hashing import seeded_hash
from stackwise.functions.ranking import seeded_rank
from stackwise.operators import encoding as E
from stackwise.operators import metrics as M
from stackwise.operators import models as ML
from stackwise.operators import sampling as S
from stackwise.operators.boosting import round_margins
from stackwise.operators.features import assemble, fit_fold_encoders
from stackwise.operators.stacking import _early_stop_flag
from stackwise.plans.training import level1_setup
from stackwise.session import new_output_dir

ID = config.ID_COL
PATIENCE = 30


def _fold_view(setup, k: int, kinds: set[str]):
    records, fs = setup.records, setup.fs
    inner = E.inner_folds(records.select(ID, "fold", "label", *fs.encoded), setup.profile.inner_folds)
    fit_encoded = E.widen(E.encode_cross_fitted(inner, k, fs.encoded), fs.encoded)
    return fit_fold_encoders(records.where(F.col("fold") != k), fs, setup.profile, config.FOLD_SEED + k,
                             fit_encoded, kinds)


def early_stopping_curve(spark: SparkSession, tables_dir: str, profile: ML.Profile = ML.FULL,
                         names: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Average precision of every early-stopped booster after each round, and the round it stops at.

    A stratified part of each fold's fit rows decides on stopping: training ends once ``PATIENCE``
    rounds bring no gain there. The model of the best round is stored under ``out_dir`` (a new
    folder by default) as ``<model>/fold_<k>``. ``names`` limits the job to some of the boosters.
    """
    setup = level1_setup(spark, tables_dir, families=list(ML.BOOSTED), names=names, folds="scores", profile=profile)
    models = [r for r in setup.models if r.get("early_stop_rounds")]
    out = out_dir or new_output_dir(spark, "early_stopping")
    curves = []
    for k in S.fold_values(setup.records):
        enc, view = _fold_view(setup, k, {"native"})
        view = _early_stop_flag(view, k).checkpoint()
        n_pos, n_neg = ML.class_counts(view.where(~F.col("_stop")))

        def work(row: dict, k=k, view=view, enc=enc, n_pos=n_pos, n_neg=n_neg):
            data = assemble(view, "native", setup.subsets[row["model_name"]], setup.fs, enc)
            wcol, wsum = ML.weight_column("ratio", n_pos, n_neg)
            train = ML.pack_rows(data.where(~F.col("_stop"))).withColumn("weight", wcol)
            est = ML.make_classifier({**row, "early_stop_rounds": None}, profile, wsum)
            model = est.fit(train)
            rounds = round_precisions(model, data)
            best = ML.best_round([-valid for _, valid in rounds], PATIENCE)
            kept = model if best == len(rounds) else ML.first_rounds(model, best)
            kept.write().save(os.path.join(out, row["model_name"], f"fold_{k}"))
            return [(row["model_name"], k, r, *both, best) for r, both in enumerate(rounds[: best + PATIENCE], start=1)]

        with ThreadPoolExecutor(max_workers=setup.workers) as pool:
            for part in pool.map(work, models):
                curves.extend(part)
    return spark.createDataFrame(
        curves,
        "model string, fold int, round int, train_average_precision double, valid_average_precision double, best_round int",
    )


def round_precisions(model: GBTClassificationModel, data: DataFrame) -> list[tuple[float, float]]:
    """Average precision after each round on the rows outside and inside the ``_stop`` part."""
    long = data.select("label", "_stop", F.posexplode(round_margins(model, data)).alias("round", "margin")).select(
        "label", "_stop", "round", ML.sigmoid_of_margin(2 * F.col("margin"), eps=0.0).alias("score")
    )
    found = {(r["round"], r["_stop"]): r["average_precision"] for r in M.average_precision(long, ["round", "_stop"]).collect()}
    return [(found.get((r, False)) or 0.0, found.get((r, True)) or 0.0) for r in range(model.getNumTrees)]


# Candidate settings searched when no grid is given: two boosters on the native view.
DEFAULT_GRIDS = {
    "gbt_shallow_fast_fs1": {"max_depth": [3, 2]},
    "sub_standard_fs1": {"learning_rate": [0.05, 0.1]},
}


def _inner_cv_folds(rows: DataFrame, k: int, n: int = 3) -> DataFrame:
    hashed = rows.withColumn("_h", seeded_hash(f"cv{k}", ID))
    ranked = seeded_rank(hashed, ["label"], "_h", ID, out="_r")
    return ranked.withColumn("cv", ((F.col("_r") - 1) % n + 1).cast("int")).drop("_h", "_r")


def grid_search(spark: SparkSession, tables_dir: str, grids: dict[str, dict[str, list]] | None = None,
                profile: ML.Profile = ML.FULL, n_inner: int = 3) -> DataFrame:
    """Inner stratified cross-validation of every candidate on each outer fold's fit rows;
    the best mean average precision (first on ties) is chosen and refitted on all fit rows."""
    grids = DEFAULT_GRIDS if grids is None else grids
    if not grids:
        return spark.createDataFrame([], "model string, fold int, candidate int, params string, mean_score double, chosen boolean")
    setup = level1_setup(spark, tables_dir, names=list(grids), folds="scores", profile=profile)
    kinds = {r["input_kind"] if r["input_kind"] in ("linear", "tree") else "native" for r in setup.models}
    out = []
    for k in S.fold_values(setup.records):
        enc, view = _fold_view(setup, k, kinds)
        view = _inner_cv_folds(view, k, n_inner).checkpoint()

        def work(row: dict, k=k, view=view, enc=enc):
            name = row["model_name"]
            kind = row["input_kind"] if row["input_kind"] in ("linear", "tree") else "native"
            data = assemble(view, kind, setup.subsets[name], setup.fs, enc)
            keys = list(grids[name])
            candidates = [dict(zip(keys, values)) for values in itertools.product(*[grids[name][x] for x in keys])]
            scored = []
            for i, cand in enumerate(candidates, start=1):
                settings = {**row, **cand, "early_stop_rounds": None}
                parts = []
                for j in range(1, n_inner + 1):
                    train = data.where(F.col("cv") != j)
                    n_pos, n_neg = ML.class_counts(train)
                    wcol, wsum = ML.weight_column(ML.weight_kind(row), n_pos, n_neg, row.get("positive_weight"))
                    model = ML.make_classifier(settings, profile, wsum).fit(train.withColumn("weight", wcol))
                    s = model.transform(data.where(F.col("cv") == j))
                    parts.append(s.select(F.lit(j).alias("cv"), "label", ML.class1_probability(s).alias("score")))
                long = parts[0]
                for p in parts[1:]:
                    long = long.unionByName(p)
                ap = M.average_precision(long, ["cv"]).agg(F.avg("average_precision")).collect()[0][0]
                scored.append((i, json.dumps(cand, sort_keys=True), ap))
            best = max(scored, key=lambda x: (x[2] if x[2] is not None else -1.0, -x[0]))[0]
            n_pos, n_neg = ML.class_counts(data)
            wcol, wsum = ML.weight_column(ML.weight_kind(row), n_pos, n_neg, row.get("positive_weight"))
            chosen = {**row, **candidates[best - 1], "early_stop_rounds": None}
            ML.make_classifier(chosen, profile, wsum).fit(data.withColumn("weight", wcol))
            return [(name, k, i, params, score, i == best) for i, params, score in scored]

        with ThreadPoolExecutor(max_workers=setup.workers) as pool:
            for part in pool.map(work, setup.models):
                out.extend(part)
    return spark.createDataFrame(out, "model string, fold int, candidate int, params string, mean_score double, chosen boolean")
