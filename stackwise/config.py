"""Column names and constants of the report schema and of the training run.

Every operator takes these as parameter defaults, so another schema can be used by
passing different lists.
"""

from __future__ import annotations

from importlib import resources

ID_COL = "INDEX_NR"
LABEL_COL = "INDICATED_DAMAGE"
TIME_COL = "TIME"
TIME_OF_DAY_COL = "TIME_OF_DAY"
MASS_COL = "AC_MASS"

# Columns the models never use; INDEX_NR stays only as the row identity.
DROP_COLUMNS = [
    "AIRPORT_ID", "LATITUDE", "LONGITUDE", "OPID", "REG", "FLT", "ENROUTE_STATE",
    "TRANSFER", "TIME", "LOCATION", "COMMENTS", "REMARKS",
]

# Coded columns that are treated as categories, spelled canonically as text.
FORCED_CATEGORICAL = [
    "ENG_1_POS", "ENG_2_POS", "ENG_3_POS", "ENG_4_POS",
    "REMAINS_COLLECTED", "REMAINS_SENT", "TIME_OF_DAY", "INCIDENT_MONTH",
]

# High-cardinality columns replaced by a shrunk label mean.
TARGET_ENCODED = ["SPECIES_ID", "AIRPORT", "AIRCRAFT", "AMA", "AMO", "EMA", "EMO"]

# Level-2 context columns, target-encoded within fold with NULL kept as a level.
CONTEXT_COLUMNS = ["AIRCRAFT", "SIZE", "PERSON"]

# Free-text channels and the columns whose presence is flagged when scoring.
TEXT_COLUMNS = ["REMARKS", "COMMENTS"]
TEXT_FLAG_COLUMNS = ["LOCATION", "REMARKS", "COMMENTS"]

# Label spellings (compared after stripping and upper-casing).
POSITIVE_LABELS = ["1", "YES", "Y", "TRUE", "DAMAGE"]
NEGATIVE_LABELS = ["0", "NO", "N", "FALSE", "NO DAMAGE"]

# Whole categorical values that mean "missing" (case-sensitive, after stripping).
MISSING_SPELLINGS = ["", "<NA>", "nan", "None", "NaN"]
MISSING_TOKEN = "__MISSING__"

# Whole CSV cell values read as missing (case-sensitive, unstripped).
CSV_NA_SPELLINGS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Hours of the day that name a bucket; every other integer hour is Night.
DAWN_HOURS = (5, 6)
DAY_HOURS = (7, 17)
DUSK_HOURS = (18, 19)

# Threshold grids: (low, high, points); point i is low + i * ((high - low) / (points - 1)).
LEVEL1_GRID = (0.1, 0.9, 50)
UPPER_GRID = (0.01, 0.95, 181)

PROBABILITY_CLIP = 1e-7
DEFAULT_THRESHOLD = 0.5
VOTE_THRESHOLD = 0.6
REDUNDANCY_CORRELATION = 0.88

# Level-1 score columns of a run, in registry order: 14 presets x 2 column subsets, then the text models.
LEVEL1_PRESETS = [
    "gbt_standard", "gbt_deep_slow", "gbt_shallow_fast", "sub_standard", "sub_feature", "sub_row",
    "rf_gini", "rf_entropy", "lr_l1", "lr_l2", "kernel_lr", "cat_standard", "cat_deep_slow", "sub_goss",
]
LEVEL1_MODELS = [f"{p}_fs{i}" for p in LEVEL1_PRESETS for i in (1, 2)] + ["text_remarks_lr", "text_comments_lr"]
LEVEL2_MODELS = ["l2_logistic_baseline", "l2_boost_standard"]
BLEND_MODEL = "l3_blended"
BLEND_WEIGHTS = {"l2_logistic_baseline": 0.5, "l2_boost_standard": 0.5}

N_FOLDS = 3
FOLD_SEED = 42
UNDERSAMPLE_FRACTION = 0.001
UNDERSAMPLE_SEED = 42
INNER_FOLDS = 5


def english_stop_words() -> list[str]:
    """The 318-word English stop list used by the text models, in alphabetical order."""
    text = resources.files("stackwise.resources").joinpath("english_stop_words.txt").read_text()
    return [w for w in text.split("\n") if w]
