"""Edge cases of the operators on small rows built here, including odd values."""

from __future__ import annotations

import math

import pytest

from stackwise import config
from stackwise.operators import cleaning as C
from stackwise.operators import metrics as M


def test_time_of_day_bucket(spark):
    times = ["05:00", "6:59", "07:00", "17:59", "18:00", "19:59", "20:00", "04:59", "1430", "-1",
             None, " ", "noon", "7.0", "12:", " 06:40 ", "24:15", "99:99", "unk", ":30"]
    want = ["Dawn", "Dawn", "Day", "Day", "Dusk", "Dusk", "Night", "Night", "Night", "Night",
            None, None, None, None, "Day", "Dawn", "Night", "Night", None, None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string")
    got = [r.b for r in df.select("i", C.time_of_day_bucket("t").alias("b")).orderBy("i").collect()]
    assert got == want


def test_time_of_day_backfill_keeps_given_values(spark):
    df = spark.createDataFrame(
        [(1, "05:10", None), (2, "05:10", " "), (3, "05:10", "NIGHT"), (4, "noon", None), (5, "20:00", "\t")],
        "INDEX_NR long, TIME string, TIME_OF_DAY string",
    )
    got = {r.INDEX_NR: r.TIME_OF_DAY for r in C.time_of_day_backfill(df).collect()}
    assert got == {1: "Dawn", 2: "Dawn", 3: "NIGHT", 4: None, 5: "Night"}
    created = C.time_of_day_backfill(df.drop("TIME_OF_DAY"))
    assert {r.INDEX_NR: r.TIME_OF_DAY for r in created.collect()}[1] == "Dawn"


def test_has_text_flags(spark):
    df = spark.createDataFrame([(1, None), (2, ""), (3, "\t"), (4, "x"), (5, "N/A"), (6, "\n  ")],
                               "INDEX_NR long, REMARKS string")
    got = {r.INDEX_NR: (r.REMARKS_HAS_TEXT, r.COMMENTS_HAS_TEXT) for r in C.has_text_flags(df).collect()}
    assert got == {1: (0, 0), 2: (0, 0), 3: (0, 0), 4: (1, 0), 5: (1, 0), 6: (0, 0)}


def test_parse_label(spark):
    values = ["1.0", "yes", "Damage", "0", "No Damage", "maybe", " yes", "damage ", "TRUE", "n", "2", "-1",
              "NaN", None, "", "NO  DAMAGE", "1e0", "+1", "0.0", " No damage", "?"]
    want = [1, 1, 1, 0, 0, None, 1, 1, 1, 0, None, None, None, None, None, None, 1, 1, 0, 0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.l for r in df.select("i", C.parse_label("v").alias("l")).orderBy("i").collect()]
    assert got == want


def test_coerce_numeric_never_gives_nan_or_infinity(spark):
    values = ["4", " 4", "4.0", "unk", "n/a", "", None, "nan", "NaN", "inf", "Infinity", "1e400", "-2.5e1", ".5", "4."]
    want = [4.0, 4.0, 4.0, None, None, None, None, None, None, None, None, None, -25.0, 0.5, 4.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, AC_MASS string")
    got = [r.AC_MASS for r in C.coerce_numeric(df).orderBy("i").collect()]
    assert got == want


def test_normalize_missing(spark):
    values = [None, " ", "nan", "NaN", "None", "<NA>", "NONE", "Unknown", " Medium ", "\tnan\n"]
    want = ["__MISSING__"] * 6 + ["NONE", "Unknown", "Medium", "__MISSING__"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r.v for r in df.select("i", C.normalize_missing("v").alias("v")).orderBy("i").collect()]
    assert got == want


def test_force_categorical_spelling(spark):
    df = spark.createDataFrame([(1, 3.0), (2, 0.0), (3, None), (4, 2.5), (5, -0.0)], "INDEX_NR long, ENG_1_POS double")
    got = {r.INDEX_NR: r.ENG_1_POS for r in C.force_categorical(df).collect()}
    assert got == {1: "3", 2: "0", 3: None, 4: "2.5", 5: "0"}


def test_normalize_columns_fails_on_collision(spark):
    df = spark.createDataFrame([(1, 2)], "`Comments ` int, COMMENTS int")
    with pytest.raises(ValueError):
        C.normalize_columns(df)
    ok = spark.createDataFrame([(1, 2)], "`time_of_day` int, `Comments ` int")
    assert C.normalize_columns(ok).columns == ["TIME_OF_DAY", "COMMENTS"]


def test_drop_unlabeled_requires_label(spark):
    df = spark.createDataFrame([(1,)], "INDEX_NR long")
    with pytest.raises(ValueError):
        C.drop_unlabeled(df)


def _long(spark, scores, labels, model="m"):
    rows = [(i, model, l, s) for i, (s, l) in enumerate(zip(scores, labels))]
    return spark.createDataFrame(rows, "INDEX_NR long, model string, label int, score double")


def test_average_precision_ties_form_one_step(spark):
    long = _long(spark, [0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 0, 1, 0, 1, 0])
    ap = M.average_precision(long, ["model"]).collect()[0]["average_precision"]
    assert ap == pytest.approx(0.755556, abs=1e-6)


def test_average_precision_without_positives_is_null(spark):
    long = _long(spark, [0.9, 0.2], [0, 0])
    assert M.average_precision(long, ["model"]).collect()[0]["average_precision"] is None


def test_best_threshold_lowest_point_on_ties(spark):
    long = _long(spark, [0.2, 0.8], [0, 1])
    best = M.best_threshold(M.threshold_curve(long, ["model"], config.UPPER_GRID), ["model"]).collect()[0]
    assert best["best_threshold"] == pytest.approx(0.203222, abs=1e-6)
    assert best["balanced_accuracy"] == 1.0


def test_balanced_accuracy_with_one_class_is_its_recall(spark):
    long = _long(spark, [0.9, 0.2, 0.7], [1, 1, 1])
    row = M.confusion_at(long, ["model"], 0.5).collect()[0]
    assert row["balanced_accuracy"] == pytest.approx(2 / 3)


def _labels(spark, n_pos, n_neg):
    rows = [(i, 1) for i in range(n_pos)] + [(n_pos + i, 0) for i in range(n_neg)]
    return spark.createDataFrame(rows, "INDEX_NR long, label int")
