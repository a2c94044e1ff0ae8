"""Building blocks of the reference SQL that states what several jobs return.

Each job module keeps its reference query as a top-level constant built from these
fragments; the tests run the constants in DuckDB over the same Parquet tables and
compare the rows with the Spark job's.
"""

from __future__ import annotations

from collections.abc import Sequence

from stackwise import config
from stackwise.functions.strings import DECIMAL_PATTERN, INTEGER_PATTERN, WHITESPACE


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def str_list(values: Sequence[str]) -> str:
    return ", ".join(quote(v) for v in values)


def strip(expr: str) -> str:
    return f"trim(CAST({expr} AS VARCHAR), {quote(WHITESPACE)})"


def parse_decimal(expr: str) -> str:
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_matches({s}, {quote(DECIMAL_PATTERN)}) "
        f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def canonical_double(expr: str) -> str:
    return (
        f"(CASE WHEN {expr} = floor({expr}) AND abs({expr}) < 1e15 "
        f"THEN CAST(CAST({expr} AS BIGINT) AS VARCHAR) ELSE CAST({expr} AS VARCHAR) END)"
    )


def parse_label(expr: str) -> str:
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_matches({s}, {quote(DECIMAL_PATTERN)}) THEN "
        f"(CASE WHEN TRY_CAST({s} AS DOUBLE) = 1 THEN 1 WHEN TRY_CAST({s} AS DOUBLE) = 0 THEN 0 END) "
        f"WHEN upper({s}) IN ({str_list(config.POSITIVE_LABELS)}) THEN 1 "
        f"WHEN upper({s}) IN ({str_list(config.NEGATIVE_LABELS)}) THEN 0 END)::INTEGER"
    )


def time_bucket(expr: str) -> str:
    h = strip(f"split_part({expr}, ':', 1)")
    hv = f"TRY_CAST({h} AS BIGINT)"
    return (
        f"(CASE WHEN regexp_matches({h}, {quote(INTEGER_PATTERN)}) THEN (CASE "
        f"WHEN {hv} BETWEEN 5 AND 6 THEN 'Dawn' WHEN {hv} BETWEEN 7 AND 17 THEN 'Day' "
        f"WHEN {hv} BETWEEN 18 AND 19 THEN 'Dusk' ELSE 'Night' END) END)"
    )


def is_blank(expr: str) -> str:
    return f"coalesce({strip(expr)} = '', true)"


def normalize_missing(expr: str) -> str:
    s = strip(expr)
    return (
        f"(CASE WHEN {s} IS NULL OR {s} IN ({str_list(config.MISSING_SPELLINGS)}) "
        f"THEN {quote(config.MISSING_TOKEN)} ELSE {s} END)"
    )


# Column order and cleaned expressions of the report tables (names already upper case).
RAW_REPORT_COLUMNS = [
    "INDEX_NR", "INCIDENT_DATE", "INCIDENT_MONTH", "INCIDENT_YEAR", "TIME", "TIME_OF_DAY",
    "AIRPORT_ID", "AIRPORT", "LATITUDE", "LONGITUDE", "RUNWAY", "STATE", "FAAREGION",
    "LOCATION", "ENROUTE_STATE", "OPID", "OPERATOR", "REG", "FLT", "AIRCRAFT", "AC_CLASS",
    "AC_MASS", "AMA", "AMO", "EMA", "EMO", "TYPE_ENG", "NUM_ENGS", "ENG_1_POS", "ENG_2_POS",
    "ENG_3_POS", "ENG_4_POS", "PHASE_OF_FLIGHT", "HEIGHT", "SPEED", "DISTANCE", "SKY",
    "PRECIPITATION", "SPECIES_ID", "SPECIES", "SIZE", "NUM_SEEN", "NUM_STRUCK", "WARNED",
    "REMAINS_COLLECTED", "REMAINS_SENT", "NR_INJURIES", "NR_FATALITIES", "REMARKS",
    "COMMENTS", "PERSON", "SOURCE", "LUPDATE", "TRANSFER", "INDICATED_DAMAGE",
]
DOUBLE_CODES = ["ENG_1_POS", "ENG_2_POS", "ENG_3_POS", "ENG_4_POS", "REMAINS_COLLECTED",
                "REMAINS_SENT", "INCIDENT_MONTH"]


def cleaned_select(table: str, with_label: bool = True) -> str:
    """SELECT of one cleaned row per record from a raw report table."""
    items = []
    for c in RAW_REPORT_COLUMNS:
        if c in config.DROP_COLUMNS:
            continue
        if c == "INDICATED_DAMAGE":
            if with_label:
                items.append(f"{parse_label(c)} AS {c}")
            continue
        if c == "TIME_OF_DAY":
            items.append(f"(CASE WHEN {is_blank(c)} THEN {time_bucket('TIME')} ELSE TIME_OF_DAY END) AS {c}")
        elif c == "AC_MASS":
            items.append(f"{parse_decimal(c)} AS {c}")
        elif c in DOUBLE_CODES:
            items.append(f"{canonical_double(c)} AS {c}")
        else:
            items.append(c)
    return f"SELECT DISTINCT ON (INDEX_NR) {', '.join(items)} FROM {table}"


CLEANED_REPORTS_CTE = f"cleaned AS ({cleaned_select('strike_reports')})"
LABELLED_CTE = CLEANED_REPORTS_CTE + ", labelled AS (SELECT * FROM cleaned WHERE INDICATED_DAMAGE IS NOT NULL)"

CLEANED_CATEGORICAL = [
    "INCIDENT_MONTH", "TIME_OF_DAY", "RUNWAY", "STATE", "FAAREGION", "OPERATOR", "AC_CLASS",
    "TYPE_ENG", "ENG_1_POS", "ENG_2_POS", "ENG_3_POS", "ENG_4_POS", "PHASE_OF_FLIGHT", "SKY",
    "PRECIPITATION", "SPECIES", "SIZE", "NUM_SEEN", "NUM_STRUCK", "WARNED", "REMAINS_COLLECTED",
    "REMAINS_SENT", "PERSON", "SOURCE",
]
CLEANED_NUMERIC = ["INCIDENT_YEAR", "AC_MASS", "NUM_ENGS", "HEIGHT", "SPEED", "DISTANCE",
                   "NR_INJURIES", "NR_FATALITIES"]


def normalized_long(table: str, columns: Sequence[str] = CLEANED_CATEGORICAL) -> str:
    """(INDEX_NR, column, value) with missing spellings normalised, from a cleaned relation."""
    parts = [
        f"SELECT INDEX_NR, {quote(c)} AS \"column\", {normalize_missing(c)} AS value FROM {table}"
        for c in columns
    ]
    return " UNION ALL ".join(parts)


def level_text(c: str) -> str:
    """Target-encoding level text of a raw report column."""
    return canonical_double(c) if c in ("AMO", "EMO") else c


def grid_sql(grid: tuple[float, float, int]) -> str:
    """(grid_index, threshold) rows of a threshold grid, in double precision."""
    lo, hi, n = grid
    return (
        f"(SELECT i::INTEGER AS grid_index, {lo!r}::DOUBLE + i * (({hi!r}::DOUBLE - {lo!r}::DOUBLE) / {n - 1}) AS threshold "
        f"FROM range({n}) t(i))"
    )


def unpivot_nulls(source: str, cols: Sequence[str], name: str = '"column"', value: str = "level") -> str:
    """Long form of ``source`` over ``cols``, NULL values kept."""
    return f"(SELECT * FROM ({source}) UNPIVOT INCLUDE NULLS ({value} FOR {name} IN ({', '.join(cols)})))"
