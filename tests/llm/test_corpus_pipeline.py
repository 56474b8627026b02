"""The corpus pipeline on small made-up documents with odd rows and columns named like those of its operators."""

import random

import pytest

import corpus_pipeline

NAMES = ("score", "predicted", "text_key", "weight", "n_words", "n_hit", "key")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{name} string" for name in NAMES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("sun", "tide", "stone", "glass", "ember", "field") for b in ("light", "row", "ing", "mark", "fall", "er")]

    def text(n=80):
        return " ".join(rng.choice(words) for _ in range(n))

    item = " ".join(f"question{i}" for i in range(12))
    texts = {i: text() for i in range(40)}
    texts |= {40: texts[3], 41: None, 42: "", 43: f"{texts[7]} {item} {texts[8]}", 44: text() + " password=abc123xyz", 45: "buy now " * 60}
    rows = [(i, t, "en", f"s{i % 2}", len(t or ""), *[f"{name} {i}" for name in NAMES]) for i, t in texts.items()]
    rows += [rows[5], (6, text(), "en", "s0", 0, *["other"] * len(NAMES)), (None, text(), None, None, 0, *[None] * len(NAMES))]
    labels = [(i, 1, 0) for i in range(30)] + [(45, 0, 0)]
    place = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{place}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{place}/labels.parquet")
    spark.createDataFrame([("q1", item), ("q2", None)], "item_id string, text string").write.parquet(f"{place}/benchmark.parquet")
    return place


def test_stages_keep_rows_and_columns(spark, folder):
    read = spark.read.parquet(f"{folder}/documents.parquet")
    found = corpus_pipeline.drop_near_duplicates(spark, read, str(folder)).collect()
    ids = sorted(r.doc_id for r in found if r.doc_id is not None)
    assert ids == sorted([*range(40), 6, 41, 43, 44, 45])  # 40 is a copy, 42 as empty as 41, the second row 5 a repeat, but both rows 6 differ
    assert sum(r.doc_id is None for r in found) == 1

    cut = {r.doc_id: r for r in corpus_pipeline.cut_benchmark_text(spark, read, str(folder)).collect()}
    assert "question1" not in cut[43].text and len(cut[43].text.split()) == 160 and cut[43].n_chars == len(cut[43].text)
    clean = {r.doc_id: r.text for r in corpus_pipeline.remove_secrets(spark, read, str(folder)).collect()}
    assert clean[44].endswith(" [removed]") and clean[41] is None


def test_columns_come_out_as_they_went_in(spark, folder):
    found = corpus_pipeline.run(spark, str(folder))
    rows = found.collect()
    assert found.columns == [*[c.split()[0] for c in SCHEMA.split(", ")], "size", "source_size", "target", "taken"]
    assert len(rows) >= 30 and all(r.taken > 0 for r in rows)
    for r in rows:
        assert r.doc_id is None or r.score == "other" or [r[name] for name in NAMES] == [f"{name} {r.doc_id}" for name in NAMES]


def test_empty_table(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
