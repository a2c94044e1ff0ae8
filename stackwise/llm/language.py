"""Language identification in two steps: the language family, then the language within it.

Every step is decided by linear support vector machines, one for each pair of families or
of languages of one family, over the frequencies of two- and three-byte sequences of the
lower-cased text. Close languages are thus told apart only from one another.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LinearSVC
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from stackwise.llm.words import LETTERS_AND_DIGITS, text_pieces

UNDETERMINED = "und"

#: Languages by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca"],
    "slavic": ["ru", "uk", "pl", "cs", "bg", "sr"],
}

#: At most about this many texts of each language are used to fit the machines.
FIT_TEXTS = 1000
FEATURES = 2048
_TEXTS_AT_ONCE = 256
_LETTERS_ONLY = LETTERS_AND_DIGITS.translate(bytes(0x20 if 48 <= b < 58 else b for b in range(256)))


def sequence_frequencies(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of hashed two- and three-byte frequencies (square roots, length one), in text order."""
    for piece in text_pieces(pc.utf8_lower(texts.cast(pa.large_string())), _LETTERS_ONLY):
        b = np.append(piece.data, [32, 32]).astype(np.uint32)
        pairs = b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77)
        triples = pairs * np.uint32(3) + b[2:] * np.uint32(0xC2B2AE3D)
        shift = np.uint32(32 - FEATURES.bit_length() + 1)
        for at in range(0, len(piece.counts), _TEXTS_AT_ONCE):
            bounds = piece.bounds[at : at + _TEXTS_AT_ONCE + 1]
            rows = len(bounds) - 1
            base = np.repeat(np.arange(rows) * FEATURES, np.diff(bounds))
            own = slice(bounds[0], bounds[-1])
            seen = np.bincount(base + ((pairs[own] * np.uint32(0x2C1B3C6D)) >> shift), minlength=rows * FEATURES)
            seen += np.bincount(base + ((triples[own] * np.uint32(0x297A2D39)) >> shift), minlength=rows * FEATURES)
            x = np.sqrt(seen.reshape(rows, FEATURES).astype(np.float32))
            yield x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


@F.arrow_udf(ArrayType(FloatType()))
def _frequencies(texts: pa.Array) -> pa.Array:
    rows = [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), FEATURES) for x in sequence_frequencies(texts)]
    return pa.concat_arrays(rows).cast(pa.list_(pa.float32()))


@dataclass
class PairwiseMachines:
    """One linear machine for each pair of classes; a positive margin speaks for the second."""

    classes: list[str]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((FEATURES, 0), np.float32))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0, np.float32))

    def decide(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class with the most wins and how surely it wins (its weakest duel, 0.5 to 1).

        Equal wins are settled by the sum of margins, then by class order.
        """
        if len(self.classes) == 1:
            return np.zeros(len(x), dtype=int), np.ones(len(x))
        margins = x @ self.weights + self.offsets
        wins = np.zeros((len(x), len(self.classes)))
        weakest = np.full((len(x), len(self.classes)), np.inf)
        for k, (a, b) in enumerate(self.pairs):
            m = margins[:, k]
            lean = np.tanh(m) / (2 * len(self.pairs))
            wins[:, a] += (m <= 0) - lean
            wins[:, b] += (m > 0) + lean
            weakest[:, a] = np.minimum(weakest[:, a], -m)
            weakest[:, b] = np.minimum(weakest[:, b], m)
        best = wins.argmax(axis=1)
        margin = np.clip(weakest[np.arange(len(x)), best], 0, 30)
        return best, 1 / (1 + np.exp(-2 * margin))


def _fit_machines(rows: DataFrame, label: str, classes: list[str]) -> PairwiseMachines:
    fitted = PairwiseMachines(classes)
    weights, offsets = [], []
    for a, b in combinations(range(len(classes)), 2):
        two = rows.where(F.col(label).isin(classes[a], classes[b]))
        machine = LinearSVC(maxIter=25, regParam=1e-4, standardization=False).fit(
            two.select("features", (F.col(label) == classes[b]).cast("double").alias("label"))
        )
        fitted.pairs.append((a, b))
        weights.append(machine.coefficients.toArray())
        offsets.append(machine.intercept)
    if weights:
        fitted.weights = np.stack(weights, axis=1).astype(np.float32)
        fitted.offsets = np.array(offsets, dtype=np.float32)
    return fitted


@dataclass
class LanguageModel:
    """The family machines and, for each family, its languages' machines."""

    families: PairwiseMachines
    languages: list[PairwiseMachines]

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        family, sure = self.families.decide(x)
        names = np.empty(len(x), dtype=object)
        for k in np.unique(family):
            own = family == k
            best, within = self.languages[k].decide(x[own])
            names[own] = np.array(self.languages[k].classes, dtype=object)[best]
            sure[own] *= within
        return names, sure

    def column(self, text: Column | str) -> Column:
        """A struct column (lang, score) for a text column.

        Null texts and texts without any letter are ``und`` with score 0. The column counts as
        non-deterministic, so that a filter on it does not make Spark identify every text twice.
        """

        @F.arrow_udf("lang string, score double")
        def identify(texts: pa.Array) -> pa.Array:
            found = [self.predict(x) for x in sequence_frequencies(texts)]
            names = np.concatenate([n for n, _ in found]) if found else np.array([], object)
            sure = np.concatenate([s for _, s in found]) if found else np.array([], float)
            lettered = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            return pa.StructArray.from_arrays(
                [
                    pc.if_else(lettered, pa.array(names, pa.string()), UNDETERMINED),
                    pc.if_else(lettered, pa.array(sure.astype(float), pa.float64()), 0.0),
                ],
                names=["lang", "score"],
            )

        return identify.asNondeterministic()(text)


def fit_language_model(
    labelled: DataFrame, families: dict[str, list[str]] = FAMILIES, fit_texts: int = FIT_TEXTS
) -> LanguageModel | None:
    """Learn from rows (doc_id, text, lang); rows without text or lang teach nothing.

    About ``fit_texts`` texts of each language are drawn by a hash of ``doc_id``. Without
    any row to learn from there is no model.
    """
    usable = labelled.where("text is not null and lang is not null")
    counts = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not counts:
        return None
    family_of = {lang: name for name, langs in families.items() for lang in langs}
    parts: dict[str, list[str]] = {}
    for lang in sorted(counts):
        parts.setdefault(family_of.get(lang, lang), []).append(lang)
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, fit_texts / n))])
    family = F.create_map(*[F.lit(v) for lang in counts for v in (lang, family_of.get(lang, lang))])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rows = (
        usable.where(draw < share[F.col("lang")])
        .select("lang", family[F.col("lang")].alias("family"), array_to_vector(_frequencies("text")).alias("features"))
        .persist()
    )
    try:
        return LanguageModel(
            _fit_machines(rows, "family", list(parts)),
            [_fit_machines(rows, "lang", langs) for langs in parts.values()],
        )
    finally:
        rows.unpersist()


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` (0 to 1); both replace columns so named.

    Without a model every row is ``und``.
    """
    if model is None:
        return documents.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    found = documents.withColumn("_language", model.column("text"))
    return found.withColumns({"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")
