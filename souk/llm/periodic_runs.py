"""Find stretches of text in which the same words come round again and again.

A run is a longest stretch of words with one smallest period that holds the
period at least twice. Each run is made of copies of a Lyndon word, a word
sequence smaller than all its own endings, under the order of words or under the
reverse one. The copies begin where the longest Lyndon word of some place begins,
so it is enough to know that word for every place, under both orders, and to see
how far its period reaches to the left and to the right.

The lengths of these words come from the grouping phase of Baier's suffix sorter.
Places are grouped by their first word. From the highest group down, each place
hands the wording of its group to the nearest place before it that stands in a
lower group; places that were handed the same wording equally often move up
into a group of their own. What a place has collected in the end is its longest
Lyndon word.

A run of m words or more repeats every m/2 of its words within itself. Words that
no repeated sequence of that length covers are set aside first: no run
holds them, and in ordinary text they are nearly all.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from souk.llm.batches import add_columns

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word that starts at each place; the end of the text is smaller than any word."""
    order = np.argsort(ranks, kind="stable")  # places by group; a group is known by its first index here
    ordered = ranks[order]
    first = np.append(0, np.searchsorted(ordered, ranks)).tolist()  # places count from 1, 0 stands for none
    heads = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[:len(ordered)])
    stop = dict(zip(heads.tolist(), [*heads[1:].tolist(), len(ranks)]))
    index = np.empty(len(ranks) + 1, np.int64)
    index[order + 1] = np.arange(len(ranks))
    order, index = (order + 1).tolist(), index.tolist()
    length = [1] * (len(ranks) + 1)
    before = list(range(len(ranks) + 1))  # the place itself while its group waits, then one to its left
    end = len(ranks)
    while end:
        begin = first[order[end - 1]]
        group = order[begin:end]
        size = length[group[0]]
        for place in group:
            before[place] = place - 1
        handed: dict[int, int] = defaultdict(int)
        for place in group:
            lower = before[place]
            while before[lower] != lower:
                lower = before[lower]
            while before[place] != lower:  # shorten the way for later searches
                before[place], place = lower, before[place]
            handed[lower] += 1
        handed.pop(0, None)
        receivers = defaultdict(list)
        for place, times in handed.items():
            receivers[first[place]].append((times, place))
        for start, members in receivers.items():
            at = stop[start]
            for times, block in groupby(sorted(members, reverse=True), key=lambda member: member[0]):
                top, moved = at, [place for _, place in block]
                for place in moved:
                    at -= 1
                    other, old = order[at], index[place]
                    order[old], index[other] = other, old
                    order[at], index[place] = place, at
                    length[place] += times * size
                for place in moved:
                    first[place] = at
                stop[at] = top
            if at > start:
                stop[start] = at
        end = begin
    return np.array(length[1:], np.int64)


class CommonExtensions:
    """Tells how far the words after, or before, two places agree."""

    def __init__(self, ranks: np.ndarray):
        self.size, self.names = len(ranks), [ranks.astype(np.int64)]
        while 2 << len(self.names) - 1 <= self.size:  # number the sequences of 2, 4, 8 ... words
            last, half = self.names[-1], 1 << len(self.names) - 1
            self.names.append(np.unique(last[:-half] * self.size + last[half:], return_inverse=True)[1])

    def after(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of equal words from `one` and from the later `other` on."""
        found = np.zeros(len(one), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, width = self.names[level], 1 << level
            going = np.flatnonzero(other + found + width <= self.size)
            going = going[names[one[going] + found[going]] == names[other[going] + found[going]]]
            found[going] += width
        return found

    def before(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Number of equal words that end right before `one` and before the later `other`."""
        found = np.zeros(len(one), np.int64)
        for level in range(len(self.names) - 1, -1, -1):
            names, width = self.names[level], 1 << level
            going = np.flatnonzero(one - found - width >= 0)
            going = going[names[one[going] - found[going] - width] == names[other[going] - found[going] - width]]
            found[going] += width
        return found


def repeating_stretches(words: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Stretches covered by sequences of `size` words that occur more than once."""
    count = len(words) - size + 1
    if count < 2:
        return []
    rolled = np.zeros(count, np.uint64)
    for place in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[place:place + count]
    order = np.argsort(rolled)
    again = np.flatnonzero(rolled[order[1:]] == rolled[order[:-1]])
    if not len(again):
        return []
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.unique(np.concatenate([order[again], order[again + 1]]))
    edges[starts] += 1
    edges[starts + size] -= 1
    covered = np.diff(np.cumsum(edges) > 0, prepend=False)
    return np.flatnonzero(covered).reshape(-1, 2).tolist()


def runs_of(words: np.ndarray, min_length: int = 12) -> np.ndarray:
    """(start, length, period) of all runs of at least `min_length` words, by start, then period.

    `words` holds one 64-bit number per word. A run holds its period at least twice.
    """
    found = [np.zeros((0, 3), np.int64)]
    for begin, end in repeating_stretches(words, (min_length + 1) // 2):
        if end - begin < min_length:
            continue
        ranks = np.unique(words[begin:end], return_inverse=True)[1]
        common, place = CommonExtensions(ranks), np.arange(end - begin)
        for ordered in (ranks, ranks.max() - ranks):
            period = lyndon_lengths(ordered)
            left, right = common.before(place, place + period), common.after(place, place + period)
            length = left + period + right
            kept = length >= np.maximum(2 * period, min_length)
            found.append(np.stack([begin + place - left, length, period], axis=1)[kept])
    every = np.concatenate(found)
    return np.unique(every[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without what follows the first period of some run."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges)[:-1] == 0)]


def mark_runs(docs: DataFrame, *, min_length: int = 12, text_col: str = "text") -> DataFrame:
    """Append `runs` (start, length, period in words) and `collapsed`, the text with one period left of each run.

    Words stand between ASCII white space; `collapsed` joins those that are left
    with single blanks. Null and empty texts have no runs and collapse to an empty
    text. A text is worked on as a whole, so one task needs some twenty times the size
    of the longest text in memory. Rows, repeated ones included, stay as they are;
    input columns named `runs` or `collapsed` are replaced.
    """
    if min_length < 2:
        raise ValueError("a run has two words at least")

    def compute(texts: pa.Array) -> list[pa.Array]:
        every, left = [], []
        for text in texts:
            words = (text.as_py() or "").encode().split()
            runs = runs_of(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64), min_length)
            every.append([dict(zip(RUN.names, run)) for run in runs.tolist()])
            left.append(b" ".join(collapse(words, runs) if len(runs) else words))
        return [pa.array(every, pa.list_(pa.struct([(name, pa.int64()) for name in RUN.names]))),
                pa.array(left, pa.binary()).cast(pa.string())]

    return add_columns(docs, [StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())], compute, text_col)
