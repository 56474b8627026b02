"""Runs of repeated words against a search over all periods, on small made-up texts."""

import random

import numpy as np
import pytest

from souk.llm.periodic_runs import lyndon_lengths, mark_runs, runs_of


def runs_by_trying_all_periods(words, min_length):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for place in range(period, len(words) + 1):
            if place == len(words) or words[place] != words[place - period]:
                if place - start >= max(2 * period, min_length):
                    found.setdefault((start, place - start), period)  # smaller periods come first
                start = place - period + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def periodic_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 9])) for _ in range(rng.randint(0, 50))]
    for _ in range(rng.randint(0, 2)):
        at = rng.randint(0, len(words))
        words[at:at] = words[at:at + rng.randint(1, 9)] * rng.randint(1, 5)
    return words


def test_lyndon_lengths_reach_to_the_next_smaller_ending():
    rng = random.Random(1)
    for _ in range(300):
        words = periodic_words(rng)
        expected = [next((j for j in range(i + 1, len(words)) if words[j:] < words[i:]), len(words)) - i for i in range(len(words))]
        assert lyndon_lengths(np.array(words, np.int64)).tolist() == expected


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_those_of_all_periods(min_length):
    rng = random.Random(min_length)
    for _ in range(300):
        words = periodic_words(rng)
        assert [tuple(run) for run in runs_of(np.array(words, np.uint64), min_length).tolist()] == runs_by_trying_all_periods(words, min_length)


def test_texts_keep_one_period_of_each_run(spark):
    verse = "round and round it goes"
    long = " ".join(f"w{i}" for i in range(50_000))
    rows = [(1, f"see \u00e4h {verse} {verse}\t{verse}  end", "x"), (1, f"see \u00e4h {verse} {verse}\t{verse}  end", "x"), (2, None, "x"), (3, "", "x"),
            (None, "a " * 12, None), (5, f"{long} {long}", "x"), (6, "a " * 11, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = [(r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in mark_runs(docs).collect()]
    once = (1, [(2, 15, 5)], f"see \u00e4h {verse} end")
    assert found == [once, once, (2, [], ""), (3, [], ""), (None, [(0, 12, 1)], "a"), (5, [(0, 100_000, 50_000)], long), (6, [], " ".join("a" * 11))]
    assert mark_runs(docs.limit(0)).count() == 0
