"""Mixing a collection to target domain weights with soft memberships.

A classifier fitted on labelled documents gives each document a probability for every
domain. Each document then gets a rate, how often it should be drawn, such that the
expected tokens of every domain meet their target. The rates solve a least-squares problem
by projected gradient: each step is one small aggregate over the whole collection, and
rates leave the range from 0 to the highest rate never.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, LongType

from stackwise.llm.words import LOWER_ASCII, text_pieces
from stackwise.session import work_dir

#: At most about this many labelled documents are used to fit the classifier.
FIT_TEXTS = 4000
#: Of each domain at least about this many, or all it has, so that rare domains are learnt too.
DOMAIN_TEXTS = 200
#: Words whose presence the classifier looks at.
TERMS = 600
STEPS = 20
#: Share of a domain's tokens that the target takes at most, so that mixed memberships
#: leave the rates room to move.
HEADROOM = 0.98
#: Largest miss of a domain's target, as a share of all target tokens, that ends the steps.
TOLERANCE = 1e-4
_SYMBOLS = np.array([b for b in range(33, 127) if not chr(b).isalnum()])
_TEXTS_AT_ONCE = 512


def _bare_words(texts: pa.Array):
    symbols = bytes(0x20 if b in _SYMBOLS else b for b in range(256))
    return text_pieces(texts, LOWER_ASCII.translate(symbols))


def _features(texts: pa.Array, terms: np.ndarray):
    """Rows for consecutive texts: which terms occur, then the square-rooted share of each symbol."""
    for piece, raw in zip(_bare_words(texts), text_pieces(texts)):
        hashes = piece.hashes()
        slot = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        hit = np.flatnonzero(terms[slot] == hashes)
        doc = np.searchsorted(piece.first, hit, side="right") - 1
        symbol = np.flatnonzero(np.isin(raw.data, _SYMBOLS))
        symbol_doc = np.searchsorted(raw.bounds, symbol, side="right") - 1
        kind = np.searchsorted(_SYMBOLS, raw.data[symbol])
        for at in range(0, len(piece.counts), _TEXTS_AT_ONCE):
            rows = min(_TEXTS_AT_ONCE, len(piece.counts) - at)
            x = np.zeros((rows, len(terms) + len(_SYMBOLS)), dtype=np.float32)
            own = slice(*np.searchsorted(doc, [at, at + rows]))
            x[doc[own] - at, slot[hit[own]]] = 1
            own = slice(*np.searchsorted(symbol_doc, [at, at + rows]))
            np.add.at(x, (symbol_doc[own] - at, len(terms) + kind[own]), 1)
            lengths = np.maximum(np.diff(raw.bounds[at : at + rows + 1]), 1)[:, None]
            x[:, len(terms) :] = np.sqrt(x[:, len(terms) :] / lengths)
            yield x


@F.arrow_udf(ArrayType(LongType()))
def _distinct_words(texts: pa.Array) -> pa.Array:
    out = []
    for piece in _bare_words(texts):
        hashes = piece.hashes().view(np.int64)
        out.extend(np.unique(hashes[a:b]) for a, b in zip(piece.first, piece.first[1:]))
    return pa.array(out, pa.list_(pa.int64()))


@dataclass
class DomainModel:
    """Domain names, the hashes of the terms looked at, and the fitted coefficients."""

    domains: list[str]
    terms: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def column(self, text: Column | str) -> Column:
        """The probability of each domain, in the order of ``domains``."""

        @F.arrow_udf(ArrayType(DoubleType()))
        def posteriors(texts: pa.Array) -> pa.Array:
            out = []
            for x in _features(texts, self.terms):
                z = x @ self.weights.T + self.offsets
                e = np.exp(z - z.max(axis=1, keepdims=True))
                out.extend(e / e.sum(axis=1, keepdims=True))
            return pa.array(out, pa.list_(pa.float64()))

        return posteriors(text)


def fit_domain_model(labelled: DataFrame, fit_texts: int = FIT_TEXTS, terms: int = TERMS) -> DomainModel | None:
    """Fit on rows (doc_id, text, domain); null texts or domains teach nothing.

    About ``fit_texts`` rows are drawn by a hash of ``doc_id``, and more of a domain that
    would have fewer than ``DOMAIN_TEXTS``; the offsets make up for what it has too many. The
    terms are the words whose presence depends most on the domain (chi-squared). Without rows
    there is no model.
    """
    usable = labelled.where("text is not null and domain is not null")
    sizes = {r.domain: r["count"] for r in usable.groupBy("domain").count().collect()}
    if not sizes:
        return None
    domains = sorted(sizes)
    share = min(1.0, fit_texts / sum(sizes.values()))
    own_share = np.array([max(share, min(1.0, DOMAIN_TEXTS / sizes[d])) for d in domains])
    number = F.array_position(F.lit(domains), F.col("domain"))
    lot = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20))
    by_domain = lot < F.element_at(F.lit([float(x) * (1 << 20) for x in own_share]), number.cast("int"))
    # A condition on the id alone is met before texts are joined to their labels.
    by_id = lot < F.lit(share * (1 << 20))
    rare = [d for d, own in zip(domains, own_share) if own > share]
    if rare:
        more = usable.where(F.col("domain").isin(rare) & by_domain).select("doc_id").distinct().collect()
        by_id = by_id | F.col("doc_id").isin([r.doc_id for r in more])
    drawn = usable.where(by_id).where(by_domain).select("text", number.alias("domain")).persist()
    try:
        rows = {r.domain - 1: r["count"] for r in drawn.groupBy("domain").count().collect()}
        total = max(1, sum(rows.values()))
        with_word = F.count("*")
        per_domain = [F.count(F.when(F.col("domain") == k + 1, 1)) for k in range(len(domains))]
        lift = sum(
            (n - with_word * rows.get(k, 0) / total) ** 2 / (with_word * max(rows.get(k, 0), 1) / total)
            for k, n in enumerate(per_domain)
        )
        best = (
            drawn.select("domain", F.explode(_distinct_words("text")).alias("word"))
            .groupBy("word").agg(lift.alias("lift")).orderBy(F.desc("lift"), "word").limit(terms).collect()
        )
        chosen = np.sort(np.array([r.word for r in best] or [0], dtype=np.int64).view(np.uint64))

        @F.arrow_udf(ArrayType(FloatType()))
        def features(texts: pa.Array) -> pa.Array:
            return pa.array([row for x in _features(texts, chosen) for row in x], pa.list_(pa.float32()))

        if len(rows) < 2:
            width = len(chosen) + len(_SYMBOLS)
            only = np.array([0.0 if k in rows else -np.inf for k in range(len(domains))])
            return DomainModel(domains, chosen, np.zeros((len(domains), width)), np.nan_to_num(only, neginf=-50.0))
        fitted = LogisticRegression(family="multinomial", maxIter=30, regParam=1e-3, standardization=False).fit(
            drawn.select(array_to_vector(features("text")).alias("features"), (F.col("domain") - 1).cast("double").alias("label"))
        )
        weights, offsets = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
        offsets = offsets + np.log(share / own_share)[: len(offsets)]
        missing = len(domains) - len(offsets)
        return DomainModel(domains, chosen, np.pad(weights, ((0, missing), (0, 0))), np.pad(offsets, (0, missing), constant_values=-50.0))
    finally:
        drawn.unpersist()


def _rate(steps: list[list[float]], highest: float) -> Column:
    """A document's rate after the given steps, each a pull on every domain."""
    if not steps:
        return F.lit(min(1.0, highest))
    pull = lambda step: F.aggregate(F.zip_with("posteriors", step, lambda p, s: p * s), F.lit(0.0), lambda a, b: a + b)
    move = lambda rate, step: F.least(F.greatest(rate - pull(step), F.lit(0.0)), F.lit(float(highest)))
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(min(1.0, highest)), move)


def _default_total(have: np.ndarray, shares: np.ndarray) -> float:
    """The size of mixture at which what the domains have differs least from their shares of it.

    This is the median, weighted by share, of the sizes that each domain could fill. A rare
    domain with a small share thus has no say in how much of the others is taken.
    """
    asked = np.flatnonzero((shares > 0) & (have > 0))
    if not len(asked):
        return 0.0
    sizes = have[asked] / shares[asked]
    order = np.argsort(sizes)
    reached = np.cumsum(shares[asked][order])
    return float(sizes[order][min(np.searchsorted(reached, reached[-1] / 2, side="right"), len(order) - 1)])


def fit_rates(members: DataFrame, wanted: np.ndarray | None, shares: np.ndarray, highest: float, max_steps: int = STEPS) -> Column:
    """The rate column for rows (tokens, posteriors) whose expected domain tokens meet the target.

    Without ``wanted`` tokens the mixture has its default size. A domain with fewer tokens than
    its target falls short of it and leaves the others' targets as they are. Steps end when the
    target is met or comes no closer, as when no rates can meet it.
    """
    n = len(shares)
    part = lambda k: F.col("posteriors")[k]
    once = members.agg(
        *[F.sum(F.col("tokens") * part(k)).alias(f"have{k}") for k in range(n)],
        *[F.sum(F.col("tokens") * part(j) * part(k)).alias(f"joint{j}_{k}") for j in range(n) for k in range(n)],
    ).first()
    have = np.array([once[f"have{k}"] or 0.0 for k in range(n)])
    joint = np.array([[once[f"joint{j}_{k}"] or 0.0 for k in range(n)] for j in range(n)])
    if wanted is None:
        wanted = np.minimum(shares * _default_total(have, shares), have) * HEADROOM * highest
    wanted = np.minimum(wanted, have * highest)
    scale = np.linalg.pinv(joint)
    steps: list[list[float]] = []
    last = np.inf
    for _ in range(max_steps):
        rate = _rate(steps, highest)
        got = members.agg(*[F.sum(F.col("tokens") * part(k) * rate) for k in range(n)]).first()
        miss = np.array([x or 0.0 for x in got]) - wanted
        largest = np.abs(miss).max()
        if largest > last:
            steps.pop()
        if largest <= TOLERANCE * max(wanted.sum(), 1.0) or largest > 0.98 * last:
            break
        last = largest
        steps.append([float(x) for x in scale @ miss])
    return _rate(steps, highest)


def mix_documents(
    documents: DataFrame, model: DomainModel | None, targets: dict[str, float], total_tokens: float | None = None, highest_rate: float = 1.0
) -> DataFrame:
    """(doc_id, tokens, posteriors, rate, copies) for every row of ``documents``.

    ``targets`` maps domains to shares of the mixture; domains left out get none.
    ``copies`` is the rate rounded up or down by a draw from ``doc_id``, so that it equals the
    rate on average. Null and empty texts have no tokens and take the rate that their
    posteriors imply. Repeated rows share posteriors and rate. Without a model all rates are 1.
    """
    tokens = F.coalesce(F.size(F.split(F.trim(F.regexp_replace("text", r"[\t-\r ]+", " ")), " ")), F.lit(0))
    tokens = F.when(F.trim(F.translate(F.coalesce("text", F.lit("")), "\t\n\x0b\f\r", "     ")) == "", 0).otherwise(tokens).cast("bigint")
    if model is None:
        return documents.select(
            "doc_id", tokens.alias("tokens"), F.array().cast("array<double>").alias("posteriors"), F.lit(1.0).alias("rate"), F.lit(1).alias("copies")
        )
    work_dir(documents.sparkSession)
    members = documents.select("doc_id", tokens.alias("tokens"), model.column("text").alias("posteriors")).checkpoint()
    shares = np.array([float(targets.get(d, 0.0)) for d in model.domains])
    shares = shares / max(shares.sum(), 1e-12)
    wanted = None if total_tokens is None else shares * total_tokens
    rate = fit_rates(members, wanted, shares, highest_rate)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return members.withColumn("rate", rate).withColumn("copies", F.floor(F.col("rate") + draw).cast("int"))
