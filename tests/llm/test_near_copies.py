"""Near-copy groups against a comparison of all pairs, on texts that the test makes up."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stackwise.llm.jaccard_join import keep_one_of_each
from stackwise.llm.near_copies import ORDERS, _with_company, group_near_copies
from stackwise.llm.word_sets import prefix_names

SCHEMA = "doc_id long, text string, n long, labels string"


def _slow_groups(texts: dict[int, str | None], size: int, percent: int) -> dict[int, tuple[int, int]]:
    sets = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[k] = {tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))} if words else set()
    group = {k: k for k in texts}
    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {k: (len(sets[k]), group[k]) for k in texts}


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Texts of all lengths, each with copies that drift away from it by single words."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdefgé", k=4)) for _ in range(500)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "one", 4: "ONE", 5: "one two", 6: "One  two", 7: "of " * 3000}
    for _ in range(150):
        text = rng.choices(words, k=rng.choice([3, 8, 20, 60, 300]))
        for _ in range(rng.choice([1, 1, 2, 6])):
            texts[len(texts)] = " ".join(text)
            text = list(text)
            for _ in range(rng.randint(0, 1 + len(text) // 18)):
                text[rng.randrange(len(text))] = rng.choice(words)
    return texts


@pytest.mark.parametrize(("size", "percent"), [(2, 80), (5, 80), (3, 90)])
def test_groups_equal_brute_force(spark, texts, size, percent):
    rows = [(k, t, 1, "clash") for k, t in texts.items()] + [(3, "one", 1, "repeated row")]
    documents = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = group_near_copies(documents, size, percent / 100).collect()
    wanted = _slow_groups(texts, size, percent)
    assert len(found) == len(rows)
    for r in found:
        assert (r.n_shingles, r.component_id) == wanted[r.doc_id], r.doc_id
        assert r.kept == (r.doc_id == r.component_id)


def test_one_large_group_beside_another_text(spark):
    """A crowded region is settled by its neighbours; what is close to it but no copy stays apart."""
    base = " ".join(f"w{k}" for k in range(60))
    copies = spark.range(800).select(F.col("id").alias("doc_id"), F.concat(F.lit(base + " x"), "id").alias("text"))
    other = spark.createDataFrame([(900, " ".join(f"w{k}" for k in range(40)) + " a b c d e f g h i j k l m n o p q")], "doc_id long, text string")
    groups = group_near_copies(copies.unionByName(other), 2, 0.8).groupBy("component_id").count().collect()
    assert sorted(map(tuple, groups)) == [(0, 800), (900, 1)]


def test_only_sets_with_company_are_searched(spark):
    """Sets 1 and 2 share the regions of orders 3 and 31; set 3 is alone in every order."""
    labels = {k: [100 * k + order for order in range(ORDERS)] for k in (1, 2, 3)}
    for order in (3, 31):
        labels[2][order] = labels[1][order]
    found = _with_company(spark.createDataFrame(list(labels.items()), "id long, labels array<long>")).collect()
    assert sorted((r.id, r.shared) for r in found) == [(1, 1 << 3 | 1 << 31), (2, 1 << 3 | 1 << 31)]


def test_no_documents(spark):
    assert group_near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_sets_meet_under_few_names():
    """Two sets just similar enough share the names asked for, and large sets do not have more names than others."""
    rng = np.random.default_rng(5)
    for n in (150, 900, 5000):
        for _ in range(20):
            hashes = np.unique(rng.integers(0, 1 << 64, n + n // 9, dtype=np.uint64))
            drawn = rng.permutation(len(hashes))
            one, other = (np.sort(hashes[drawn[s]]) for s in (slice(0, n), slice(n // 9, None)))
            (a, needed), (b, also_needed) = prefix_names(one, 0.8), prefix_names(other, 0.8)
            assert max(len(a), len(b)) <= 200
            assert len(np.intersect1d(a, b)) >= max(needed, also_needed)


def test_documents_move_once_to_drop_copies(spark, tmp_path):
    rows = [(k % 40, f"text {k % 40} of its own", 1, "x") for k in range(50)] + [(90, "text 3 OF its own", 1, "x"), (None, None, 1, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents"))
    kept = keep_one_of_each(spark.read.parquet(str(tmp_path / "documents")))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == list(range(40))
    assert kept._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 1
