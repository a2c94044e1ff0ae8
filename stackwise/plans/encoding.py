"""Encoding jobs: shrunk label means, vocabularies, one-hot and ordinal codes, scaling."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stackwise import config
from stackwise.operators import cleaning as C
from stackwise.operators import encoding as E
from stackwise.operators import metrics as M
from stackwise.operators.sampling import fold_values
from stackwise.plans import sqltext as Q
from stackwise.plans.cleaning import cleaned_holdout, cleaned_reports, labelled_reports
from stackwise.plans.metrics import _best_sql, _curve_sql
from stackwise.session import new_output_dir, work_dir
from stackwise.sources.run_files import save_fitted
from stackwise.sources.tables import read_table

TE = config.TARGET_ENCODED
ID = config.ID_COL


def _raw_levels(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """Distinct records of a raw report table with their target-encoded columns."""
    raw = C.normalize_columns(read_table(spark, tables_dir, table))
    return C.distinct_records(raw.select(ID, *TE))


def _fold_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """base_scores records (INDEX_NR, fold, label) with their raw column values from the reports."""
    folds = read_table(spark, tables_dir, "base_scores").select(ID, "fold", "label")
    return folds.join(_raw_levels(spark, tables_dir, "strike_reports"), ID)


def target_encode(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the shrunk label-mean encoder on the labelled reports; encode every holdout record.

    The encoder, level statistics and overall mean, is stored in ``out_dir`` (a new folder by default) and read from there.
    """
    raw = C.normalize_columns(read_table(spark, tables_dir, "strike_reports"))
    labelled = raw.select(ID, *TE, C.parse_label(config.LABEL_COL).alias("label")).where("label is not null")
    fit = C.distinct_records(labelled)
    stats, g = E.fit_target_encoder(fit, TE)
    stats = save_fitted(out_dir or new_output_dir(spark, "target_encoder"), {"levels": stats}, mean=g)["levels"]
    holdout = E.long_levels(_raw_levels(spark, tables_dir, "strike_holdout"), TE, [ID])
    return E.apply_target_encoder(holdout, stats, g).select(ID, "column", "encoded")


_TE_LEVELS = ", ".join(f"{Q.level_text(c)} AS {c}" for c in TE)
_TE_COLS = ", ".join(TE)


def _shrunk_sql(n: str, s: str, g: str) -> str:
    m = f"({s} / {n})"
    prior = f"({g} * (1.0::DOUBLE - {g}))"
    within = f"({m} * (1.0::DOUBLE - {m}))"
    denom = f"({n} * {prior} + {within})"
    lam = f"({n} * {prior} / {denom})"
    return f"(CASE WHEN {n} IS NULL OR {n} = 0 OR {denom} = 0 THEN {g} ELSE {lam} * {m} + (1.0::DOUBLE - {lam}) * {g} END)"


TARGET_ENCODE_SQL = (
    f"WITH raw AS (SELECT DISTINCT ON (INDEX_NR) INDEX_NR, {Q.parse_label('INDICATED_DAMAGE')} AS label, {_TE_LEVELS} "
    "FROM strike_reports), fit AS (SELECT * FROM raw WHERE label IS NOT NULL), "
    "g AS (SELECT avg(label::DOUBLE) AS g FROM fit), "
    f"st AS (SELECT \"column\", level, count(*) AS n, sum(label)::DOUBLE AS s FROM "
    f"{Q.unpivot_nulls(f'SELECT label, {_TE_COLS} FROM fit', TE)} GROUP BY ALL), "
    f"h AS {Q.unpivot_nulls(f'SELECT DISTINCT ON (INDEX_NR) INDEX_NR, {_TE_LEVELS} FROM strike_holdout', TE)} "
    f"SELECT h.INDEX_NR, h.\"column\", CASE WHEN h.level IS NULL THEN NULL ELSE {_shrunk_sql('st.n', 'st.s', 'g.g')} END AS encoded "
    "FROM h CROSS JOIN g LEFT JOIN st ON h.\"column\" = st.\"column\" AND h.level IS NOT DISTINCT FROM st.level"
)


def target_encode_oof(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Out-of-fold encodings: a record in fold k is encoded from the other folds' records.

    What models of each fold need beside that is stored in ``out_dir`` (a new folder by default), by fold:
    ``train``, the fold's train rows, each encoded by those of the other inner folds, so that no
    row's own label is in its encoding; and ``holdout``, the new reports encoded from all train rows.
    """
    work_dir(spark)
    inner = E.inner_folds(_fold_records(spark, tables_dir)).checkpoint()
    records = inner.drop("inner")
    holdout = E.long_levels(_raw_levels(spark, tables_dir, "strike_holdout").checkpoint(), TE, [ID])
    train, new = [], []
    for k in fold_values(records.select("fold")):
        train.append(E.encode_cross_fitted(inner, k, TE).withColumn("fold", F.lit(k)))
        stats, g = E.fit_target_encoder(records.where(F.col("fold") != k), TE)
        new.append(E.apply_target_encoder(holdout, stats, g).select(ID, "column", "encoded", F.lit(k).alias("fold")))
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    save_fitted(out_dir or new_output_dir(spark, "fold_encodings"), {"train": union(train), "holdout": union(new)})
    enc = E.encode_out_of_fold(records, TE)
    return enc.select(ID, "column", F.col("fold").cast("int"), "encoded")


def _oof_sql(records: str, cols: list[str], mask: str, null_value: str = "NULL") -> str:
    c = ", ".join(cols)
    return (
        f"(WITH rec AS ({records}), long AS {Q.unpivot_nulls('SELECT * FROM rec', cols)}, "
        "pf AS (SELECT fold, \"column\", level, count(*) AS n, sum(label)::DOUBLE AS s FROM long GROUP BY ALL), "
        "tot AS (SELECT \"column\", level, count(*) AS n, sum(label)::DOUBLE AS s FROM long GROUP BY ALL), "
        "comp AS (SELECT pf.fold, pf.\"column\", pf.level, tot.n - pf.n AS n, tot.s - pf.s AS s FROM pf JOIN tot "
        "ON pf.\"column\" = tot.\"column\" AND pf.level IS NOT DISTINCT FROM tot.level), "
        "fl AS (SELECT fold, count(*) AS n, sum(label)::DOUBLE AS s FROM rec GROUP BY fold), "
        "g AS (SELECT fold, (sum(s) OVER () - s) / (sum(n) OVER () - n) AS g FROM fl) "
        f"SELECT long.INDEX_NR, long.\"column\", long.fold::INTEGER AS fold, long.label, "
        f"CASE WHEN {mask} AND long.level IS NULL THEN {null_value} ELSE {_shrunk_sql('comp.n', 'comp.s', 'g.g')} END AS encoded "
        "FROM long JOIN g USING (fold) LEFT JOIN comp ON long.fold = comp.fold AND long.\"column\" = comp.\"column\" "
        "AND long.level IS NOT DISTINCT FROM comp.level)"
    )


_FOLD_RECORDS_SQL = (
    f"SELECT b.INDEX_NR, b.fold, b.label, {', '.join('r.' + c for c in TE)} FROM base_scores b JOIN "
    f"(SELECT DISTINCT ON (INDEX_NR) INDEX_NR, {_TE_LEVELS} FROM strike_reports) r USING (INDEX_NR)"
)
TARGET_ENCODE_OOF_SQL = f"SELECT INDEX_NR, \"column\", fold, encoded FROM {_oof_sql(_FOLD_RECORDS_SQL, TE, 'true')}"


def encoded_column_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each high-cardinality column's out-of-fold encoding alone separates damaged
    records: best threshold on the 50-point grid and balanced accuracy there.

    A NULL value scores the fit rows' mean label.
    """
    enc = E.encode_out_of_fold(_fold_records(spark, tables_dir), TE)
    long = enc.select(
        F.col("column").alias("model"), "label", F.coalesce(F.col("encoded"), F.col("g")).alias("score")
    )
    best = M.best_threshold(M.threshold_curve(long, ["model"], config.LEVEL1_GRID), ["model"])
    n = long.groupBy("model").agg(F.count(F.lit(1)).alias("n_rows"))
    return best.join(n, "model").select("model", "best_threshold", "balanced_accuracy", "n_rows")


_SCREEN_LONG = (
    f"(SELECT \"column\" AS model, label, encoded AS score FROM "
    f"{_oof_sql(_FOLD_RECORDS_SQL, TE, 'true', 'g.g')})"
)
ENCODED_COLUMN_SCREEN_SQL = (
    f"SELECT model, best_threshold, balanced_accuracy, n_rows FROM "
    f"{_best_sql(_curve_sql(_SCREEN_LONG, config.LEVEL1_GRID, 'model'), 'model')} "
    f"JOIN (SELECT model, count(*) AS n_rows FROM {_SCREEN_LONG} GROUP BY model) USING (model)"
)


def context_encodings(records: DataFrame, cols=config.CONTEXT_COLUMNS) -> DataFrame:
    """``<COL>_TE`` per record, encoded within fold with NULL kept as a level (never output as NULL).

    SIZE and PERSON are normalised first; AIRCRAFT is used as stored.
    """
    normalize = [c for c in cols if c != "AIRCRAFT"]
    enc = E.encode_out_of_fold(records, cols, normalize=normalize, mask_null=False)
    wide = E.widen(enc, cols, suffix="_TE")
    return records.select(ID, "fold").join(wide, ID)


def inject_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aircraft, size and reporter context of each record, target-encoded within fold."""
    base = read_table(spark, tables_dir, "base_scores").select(ID, "fold", "label", *config.CONTEXT_COLUMNS)
    out = context_encodings(base)
    return out.select(ID, F.col("fold").cast("int"), *[f"{c}_TE" for c in config.CONTEXT_COLUMNS])


_CONTEXT_RECORDS_SQL = (
    f"SELECT INDEX_NR, fold, label, AIRCRAFT, {Q.normalize_missing('SIZE')} AS SIZE, "
    f"{Q.normalize_missing('PERSON')} AS PERSON FROM base_scores"
)
INJECT_CONTEXT_SQL = (
    f"WITH e AS {_oof_sql(_CONTEXT_RECORDS_SQL, config.CONTEXT_COLUMNS, 'false')} "
    "SELECT INDEX_NR, any_value(fold) AS fold, "
    + ", ".join(f"max(CASE WHEN \"column\" = '{c}' THEN encoded END) AS {c}_TE" for c in config.CONTEXT_COLUMNS)
    + " FROM e GROUP BY INDEX_NR"
)


# ---------------------------------------------------------------- vocabularies and codes

def _normalized_categoricals(df: DataFrame, train_schema=None) -> DataFrame:
    schema = train_schema if train_schema is not None else df.schema
    cats = [c for c in C.columns_with_role(schema, C.ROLE_CATEGORICAL) if c in df.columns]
    return df.select(ID, *[C.normalize_missing(c).alias(c) for c in cats]).unpivot([ID], cats, "column", "value")


def training_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = C.clean_table(read_table(spark, tables_dir, "strike_reports"), dedupe=False)
    long = _normalized_categoricals(cleaned)
    return E.category_vocabulary(long.select("column", F.col("value").alias("level")))


def category_vocabulary(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sorted levels of every categorical column of the cleaned training records, stored in ``out_dir`` (a new folder by default)."""
    levels = training_vocabulary(spark, tables_dir).select("column", "level", "code")
    return save_fitted(out_dir or new_output_dir(spark, "vocabulary"), {"levels": levels})["levels"]


_VOCAB_SQL = (
    f"(SELECT \"column\", value AS level, (row_number() OVER (PARTITION BY \"column\" ORDER BY value) - 1)::INTEGER AS code "
    f"FROM (SELECT DISTINCT \"column\", value FROM ({Q.normalized_long('cleaned')})))"
)
CATEGORY_VOCABULARY_SQL = f"WITH {Q.CLEANED_REPORTS_CTE} SELECT * FROM {_VOCAB_SQL}"


def _holdout_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    train_schema = cleaned_reports(spark, tables_dir).schema
    return _normalized_categoricals(cleaned_holdout(spark, tables_dir), train_schema)


def align_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout categorical values with levels unknown to training turned into NULL."""
    aligned = E.align_categories(_holdout_long(spark, tables_dir), training_vocabulary(spark, tables_dir))
    return aligned.select(ID, "column", "value")


_HOLDOUT_CTE = f"hcleaned AS ({Q.cleaned_select('strike_holdout', with_label=False)})"
ALIGN_CATEGORIES_SQL = (
    f"WITH {Q.CLEANED_REPORTS_CTE}, {_HOLDOUT_CTE}, v AS (SELECT * FROM {_VOCAB_SQL}), "
    f"h AS ({Q.normalized_long('hcleaned')}) SELECT h.INDEX_NR, h.\"column\", v.level AS value FROM h "
    "LEFT JOIN v ON h.\"column\" = v.\"column\" AND h.value = v.level"
)


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sparse one-hot slots of the holdout over the training levels; unknown levels give no row."""
    cleaned = cleaned_reports(spark, tables_dir)
    order = C.columns_with_role(cleaned.schema, C.ROLE_CATEGORICAL)
    slots = E.one_hot_slots(training_vocabulary(spark, tables_dir), order)
    long = _holdout_long(spark, tables_dir)
    hit = long.join(slots, (long["column"] == slots["column"]) & (long["value"] == slots["level"]))
    return hit.select(long[ID], long["column"], slots["level"], slots["index"], F.lit(1.0).alias("value"))


_ORDER_CASE = " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(Q.CLEANED_CATEGORICAL))
ONE_HOT_ENCODE_SQL = (
    f"WITH {Q.CLEANED_REPORTS_CTE}, {_HOLDOUT_CTE}, v AS (SELECT * FROM {_VOCAB_SQL}), "
    f"sz AS (SELECT \"column\", count(*) AS size, CASE \"column\" {_ORDER_CASE} END AS pos FROM v GROUP BY \"column\"), "
    "off AS (SELECT \"column\", coalesce(sum(size) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM sz), "
    f"h AS ({Q.normalized_long('hcleaned')}) "
    "SELECT h.INDEX_NR, h.\"column\", v.level, (off.o + v.code)::INTEGER AS index, 1.0::DOUBLE AS value FROM h "
    "JOIN v ON h.\"column\" = v.\"column\" AND h.value = v.level JOIN off ON off.\"column\" = v.\"column\""
)


def ordinal_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout categorical values as their code in the sorted training levels, -1 when unknown."""
    aligned = E.align_categories(_holdout_long(spark, tables_dir), training_vocabulary(spark, tables_dir))
    return aligned.select(ID, "column", F.coalesce(F.col("code"), F.lit(-1)).cast("double").alias("code"))


ORDINAL_ENCODE_SQL = (
    f"WITH {Q.CLEANED_REPORTS_CTE}, {_HOLDOUT_CTE}, v AS (SELECT * FROM {_VOCAB_SQL}), "
    f"h AS ({Q.normalized_long('hcleaned')}) SELECT h.INDEX_NR, h.\"column\", coalesce(v.code, -1)::DOUBLE AS code FROM h "
    "LEFT JOIN v ON h.\"column\" = v.\"column\" AND h.value = v.level"
)


def standard_scale(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Numeric columns of the labelled records standardised by their mean and population deviation.

    Each column's mean and scale are stored in ``out_dir`` (a new folder by default).
    """
    fit = labelled_reports(spark, tables_dir)
    numeric = C.columns_with_role(fit.schema, C.ROLE_NUMERIC)
    params = E.fit_standard_scaler(fit, numeric)
    save_fitted(out_dir or new_output_dir(spark, "scaler"), {}, **params)
    scaled = E.apply_standard_scaler(fit.select(ID, *[F.col(c).cast("double") for c in numeric]), params)
    return scaled.unpivot([ID], numeric, "column", "value")


STANDARD_SCALE_SQL = (
    f"WITH {Q.LABELLED_CTE}, long AS "
    + Q.unpivot_nulls("SELECT INDEX_NR, " + ", ".join(f"CAST({c} AS DOUBLE) AS {c}" for c in Q.CLEANED_NUMERIC)
                      + " FROM labelled", Q.CLEANED_NUMERIC, value="value") + ", "
    "p AS (SELECT \"column\", coalesce(avg(value), 0) AS m, CASE WHEN stddev_pop(value) > 0 THEN stddev_pop(value) ELSE 1 END AS sc "
    "FROM long GROUP BY ALL) SELECT INDEX_NR, \"column\", (value - m) / sc AS value FROM long JOIN p USING (\"column\")"
)
