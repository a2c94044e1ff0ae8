"""All five stages on small tables that the test makes up, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string"
WORDS = {"en": "the of and house river light morning stone walks over", "fr": "le la et maison rivière lumière matin pierre marche sur"}


def _tables(spark, folder, languages=True) -> tuple[str, dict[int, str | None]]:
    rng = random.Random(2)
    texts: dict[int, str | None] = {}
    for k in range(240):
        texts[k] = " ".join(w + rng.choice(["", "s", "e", "r"]) for w in rng.choices(WORDS["fr" if k % 3 == 0 else "en"].split(), k=40))
    item = " ".join(f"question{k}" for k in range(12))
    texts |= {240: texts[7], 241: texts[8] + " more", 242: None, 243: "", 244: "12 34 !?", 245: f"{texts[1]} {item} {texts[2]}"}
    lang = lambda k: None if k % 5 == 0 or not languages else "fr" if k % 3 == 0 else "en"
    rows = [(k, t, lang(k), None if k % 4 else "web", None, 7.0, "clash") for k, t in texts.items()]
    spark.createDataFrame([*rows, rows[9]], DOCUMENTS).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labels = [(k, None if k % 11 == 0 else int(k % 4 > 0), int(k % 10 == 0)) for k in range(200)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder), texts


def test_stages_in_turn(spark, tmp_path):
    folder, texts = _tables(spark, tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        columns = docs.columns
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        kept[name] = [r.doc_id for r in docs.select("doc_id").collect()]
        assert name == "shards" or docs.columns == columns
        if name == "language":
            assert docs.where("lang is null or score <> 7 or lang_pred <> 'clash'").isEmpty()
    assert set(kept["language"]) == set(texts) - {242, 243, 244}
    assert sorted(kept["near_copies"]) == sorted(set(kept["language"]) - {240, 241})
    assert set(kept["benchmark"]) == set(kept["near_copies"]) - {245}
    assert kept["mixture"] and set(kept["mixture"]) <= set(kept["benchmark"])
    assert sorted(kept["shards"]) == sorted(kept["mixture"])


def test_documents_stay_where_no_language_is_known(spark, tmp_path):
    folder, texts = _tables(spark, tmp_path, languages=False)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.identify_language(spark, docs, folder).count() == len(texts) + 1
