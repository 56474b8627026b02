"""Hard negatives against a plain search, with ties, blocks of anchors and rows that take no part."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from souk.llm import hard_negatives
from souk.llm.hard_negatives import SlotBest, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, place string"


def plain_search(rows):
    usable = [(i, [math.floor(256 * x) for x in vector], label) for i, vector, label, _ in rows
              if i is not None and label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector)]
    found = []
    for anchor, vector, label in usable:
        if anchor % 10:
            continue
        scored = sorted((-sum(map(int.__mul__, vector, other)), i, kind) for i, other, kind in usable if i != anchor)
        for score, positive, _ in [row for row in scored if row[2] == label][:5]:
            hard = [(i, -s) for s, i, kind in scored if kind != label and 30 * -score <= 100 * -s <= 90 * -score][:10]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(hard, 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.1, 0.5, 0.9, -0.2]) for _ in range(6)], rng.randrange(3), "x") for i in range(300)]
    rows[7:12] = [(7, None, 1, "x"), (8, [0.1, None] * 3, 1, "x"), (9, [float("nan")] * 6, 1, "x"), (10, [float("inf")] * 6, 1, "x"), (11, [0.5] * 6, None, "x")]
    return [*rows, (None, [0.5] * 6, 1, "x"), *[(i, [0.5] * 6, 2, None) for i in range(300, 340)]]


@pytest.mark.parametrize("per_block", [4096, 7])
def test_equal_to_a_plain_search(spark, rows, monkeypatch, per_block):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_BLOCK", per_block)
    monkeypatch.setattr(hard_negatives, "ROWS_PER_TASK", 100)
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(row) for row in found.collect()) == plain_search(rows)


def test_no_anchors_and_no_rows(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    assert mine_hard_negatives(table, F.lit(False)).count() == 0
    assert mine_hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_slots_keep_the_best_of_each_score_range():
    best = SlotBest(np.array([0]), np.array([[1.0]]), np.array([0]), np.array([[9, 9, 4]]), 2, False)
    for start in (1, 6, 11):  # the smaller of equal scores' ids stays
        ids = np.arange(start, start + 5)
        best.add(ids, (ids % 11).astype(float)[:, None], np.ones(5, int))
    assert sorted(zip(*best.held[1:].tolist())) == [(2, 8, 8), (2, 9, 9), (3, 4, 4), (3, 4, 15)]
