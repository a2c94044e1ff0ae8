"""Cleaning operators for raw report tables.

Each function is a narrow ``DataFrame -> DataFrame`` (or column) transform, so a whole
cleaning pass fuses into one whole-stage-codegen projection. The only shuffle is the
removal of repeated records, done after the wide text columns are dropped so the
shuffle carries only what the models use.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stackwise import config
from stackwise.functions.strings import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    canonical_text,
    has_text,
    is_blank,
    parse_decimal,
    strip,
)


def normalized_name(name: str) -> str:
    """Column name with surrounding white space removed and letters upper-cased."""
    return name.strip().upper()


def column_name_map(df: DataFrame) -> list[tuple[int, str, str]]:
    """(1-based position, stored name, normalised name) per column; fails on a collision."""
    rows = [(i + 1, n, normalized_name(n)) for i, n in enumerate(df.columns)]
    seen: dict[str, str] = {}
    for _, source, name in rows:
        if name in seen:
            raise ValueError(f"columns {seen[name]!r} and {source!r} both normalise to {name!r}")
        seen[name] = source
    return rows


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its stripped, upper-cased name; fails on a collision."""
    return df.toDF(*[name for _, _, name in column_name_map(df)])


def prune_columns(
    df: DataFrame,
    drop: Sequence[str] = config.DROP_COLUMNS,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Drop the listed columns that exist, or keep exactly ``keep`` in the given order."""
    if keep is not None:
        return df.select(*keep)
    present = set(df.columns)
    return df.drop(*[c for c in drop if c in present])


def distinct_records(df: DataFrame, id_col: str = config.ID_COL) -> DataFrame:
    """One row per record number; repeats are whole-row copies, so any copy will do."""
    return df.dropDuplicates([id_col])


def time_of_day_bucket(time_col: Column | str) -> Column:
    """Dawn, Day, Dusk or Night from the integer before the first colon; NULL if unparsable.

    5-6 Dawn, 7-17 Day, 18-19 Dusk and any other integer Night (so 1430 and -1 are Night).
    """
    c = F.col(time_col) if isinstance(time_col, str) else time_col
    hour_text = strip(F.substring_index(c.cast("string"), ":", 1))
    hour = hour_text.try_cast("bigint")
    bucket = (
        F.when(hour.between(*config.DAWN_HOURS), F.lit("Dawn"))
        .when(hour.between(*config.DAY_HOURS), F.lit("Day"))
        .when(hour.between(*config.DUSK_HOURS), F.lit("Dusk"))
        .otherwise(F.lit("Night"))
    )
    return F.when(hour_text.rlike(INTEGER_PATTERN), bucket)


def time_of_day_backfill(
    df: DataFrame,
    time_col: str = config.TIME_COL,
    tod_col: str = config.TIME_OF_DAY_COL,
) -> DataFrame:
    """Fill NULL or blank time-of-day values from the bucket of the time; others stay as stored."""
    cols = set(df.columns)
    if time_col not in cols:
        return df
    if tod_col not in cols:
        return df.withColumn(tod_col, time_of_day_bucket(time_col))
    return df.withColumn(
        tod_col,
        F.when(is_blank(tod_col), time_of_day_bucket(time_col)).otherwise(F.col(tod_col).cast("string")),
    )


def has_text_flags(df: DataFrame, cols: Sequence[str] = config.TEXT_FLAG_COLUMNS) -> DataFrame:
    """Add ``<COL>_HAS_TEXT``: 1 when the value has a non-white-space character; absent columns give 0."""
    present = set(df.columns)
    return df.withColumns(
        {
            f"{c}_HAS_TEXT": has_text(c) if c in present else F.lit(0)
            for c in cols
        }
    )


def text_channel(df: DataFrame, col: str) -> Column:
    """Stripped text with NULL as the empty string; an absent column is all empty."""
    if col not in df.columns:
        return F.lit("")
    return F.coalesce(strip(F.col(col).cast("string")), F.lit(""))


def extract_text(df: DataFrame, cols: Sequence[str] = config.TEXT_COLUMNS) -> DataFrame:
    """Add ``<COL>_TEXT`` for each free-text channel."""
    return df.withColumns({f"{c}_TEXT": text_channel(df, c) for c in cols})


def coerce_numeric(df: DataFrame, cols: Sequence[str] = (config.MASS_COL,)) -> DataFrame:
    """Parse each column as a finite double; anything unparsable becomes NULL."""
    present = set(df.columns)
    return df.withColumns({c: parse_decimal(c) for c in cols if c in present})


def force_categorical(df: DataFrame, cols: Sequence[str] = config.FORCED_CATEGORICAL) -> DataFrame:
    """Turn coded columns into category text with one canonical spelling per code."""
    types = dict(df.dtypes)
    return df.withColumns({c: canonical_text(c, types[c]) for c in cols if c in types})


def parse_label(c: Column | str) -> Column:
    """1, 0 or NULL from a typed label.

    A decimal number gives 1 or 0 when it equals 1 or 0 and NULL otherwise; any other
    text is stripped, upper-cased and looked up in the label spellings.
    """
    col = F.col(c) if isinstance(c, str) else c
    s = strip(col.cast("string"))
    num = s.try_cast("double")
    numeric = F.when(num == 1, F.lit(1)).when(num == 0, F.lit(0))
    word = F.upper(s)
    worded = (
        F.when(word.isin(config.POSITIVE_LABELS), F.lit(1))
        .when(word.isin(config.NEGATIVE_LABELS), F.lit(0))
    )
    return F.when(s.rlike(DECIMAL_PATTERN), numeric).otherwise(worded).cast("int")


def require_label(df: DataFrame, label_col: str = config.LABEL_COL) -> None:
    if label_col not in df.columns:
        raise ValueError(f"the training table has no label column {label_col!r}")


def drop_unlabeled(df: DataFrame, label_col: str = config.LABEL_COL) -> DataFrame:
    """Keep rows whose (already parsed) label is not NULL; the label column is required."""
    require_label(df, label_col)
    return df.where(F.col(label_col).isNotNull())


def drop_label(df: DataFrame, label_col: str = config.LABEL_COL) -> DataFrame:
    """Remove any label column from a table to score; no row is dropped."""
    return df.drop(label_col) if label_col in df.columns else df


def normalize_missing(c: Column | str) -> Column:
    """Stripped category value; NULL and the missing spellings become the missing token."""
    col = F.col(c) if isinstance(c, str) else c
    s = strip(col.cast("string"))
    return F.when(s.isNull() | s.isin(config.MISSING_SPELLINGS), F.lit(config.MISSING_TOKEN)).otherwise(s)


def align_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the given columns, in order and type; absent ones are NULL, extra ones dropped."""
    present = set(df.columns)
    return df.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in schema.fields
        ]
    )


ROLE_ID = "id"
ROLE_LABEL = "label"
ROLE_TARGET = "target_encoded"
ROLE_CATEGORICAL = "categorical"
ROLE_NUMERIC = "numeric"
ROLE_TIME = "time"


def column_roles(
    schema: T.StructType,
    id_col: str = config.ID_COL,
    label_col: str = config.LABEL_COL,
    target_encoded: Sequence[str] = config.TARGET_ENCODED,
) -> list[tuple[str, str]]:
    """(column, role) for each column of a cleaned schema, in column order."""
    roles = []
    te = set(target_encoded)
    for f in schema.fields:
        if f.name == id_col:
            role = ROLE_ID
        elif f.name == label_col:
            role = ROLE_LABEL
        elif f.name in te:
            role = ROLE_TARGET
        elif isinstance(f.dataType, T.StringType):
            role = ROLE_CATEGORICAL
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType, T.DateType)):
            role = ROLE_TIME
        else:
            role = ROLE_NUMERIC
        roles.append((f.name, role))
    return roles


def columns_with_role(schema: T.StructType, role: str, **kwargs) -> list[str]:
    return [c for c, r in column_roles(schema, **kwargs) if r == role]


def clean_table(
    df: DataFrame,
    label_col: str = config.LABEL_COL,
    text_flags: bool = False,
    dedupe: bool = True,
    id_col: str = config.ID_COL,
) -> DataFrame:
    """The whole cleaning pass, in order: names, time of day, (text flags), mass, coded
    categories, dropped columns, label; then one row per record number.

    The label is parsed only when the column is present, so the same pass cleans a
    table to score.
    """
    out = normalize_columns(df)
    out = time_of_day_backfill(out)
    if text_flags:
        out = has_text_flags(out)
    out = coerce_numeric(out)
    out = force_categorical(out)
    out = prune_columns(out)
    if label_col in out.columns:
        out = out.withColumn(label_col, parse_label(label_col))
    if dedupe:
        out = distinct_records(out, id_col)
    return out


def labelled_records(df: DataFrame, label_col: str = config.LABEL_COL) -> DataFrame:
    """Cleaned, distinct records whose label parses to 0 or 1."""
    require_label(normalize_columns(df), label_col)
    return drop_unlabeled(clean_table(df, label_col=label_col), label_col)
