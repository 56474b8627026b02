"""Run-length compressed Burrows-Wheeler index of many short texts.

Sorting all suffixes of repetitive texts puts equal continuations side by side,
so the bytes before them form long runs. The index keeps one entry per run, with
a sampled text position at each run's ends. Patterns are streamed through it
from their last byte to their first, all at once: each keeps the row of its
longest match so far, steps back while the bytes agree, and otherwise jumps to the
nearest run of the wanted byte and shortens its match to what the sampled
position there has in common with it.
"""

from __future__ import annotations

import numpy as np


def _shifted(values: np.ndarray, by: int) -> np.ndarray:
    return np.append(values[by:], np.zeros(min(by, len(values)), values.dtype))


def sort_suffixes(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """All suffixes in order, and whether each differs from the one before it in its first `length` bytes.

    `text` is a row of texts, each closed by a zero byte. A suffix ends with its own text, and equal
    ones stand in the order of their texts. They are sorted by their first 8 bytes; those still alike
    are sorted again by 16, 32 and so on until no two are alike.
    """
    packed = text.astype(np.uint64)
    for width in (1, 2, 4):
        packed = packed << np.uint64(8 * width) | _shifted(packed, width)
    ends = np.flatnonzero(text == 0)
    number = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=-1))
    left = ends[number] - np.arange(len(text))
    short = np.flatnonzero(left < 8)  # drop what belongs to the next text
    unused = np.uint64(8) * (np.uint64(8) - left[short].astype(np.uint64))
    packed[short] = np.where(left[short] > 0, packed[short] >> np.minimum(unused, np.uint64(56)) << np.minimum(unused, np.uint64(56)), 0)
    order = np.argsort(packed)
    rank = np.zeros(len(text), np.int64)  # the first place in the order of those alike
    alike = np.arange(len(text))  # places in the order that are not settled

    def settle(keys: np.ndarray) -> np.ndarray:
        """Give the suffixes at the `alike` places, sorted by `keys`, their ranks; returns the places that are still alike."""
        heads = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        rank[order[alike]] = alike[np.flatnonzero(heads)][np.cumsum(heads) - 1]
        return alike[~(heads & np.append(heads[1:], True)[:len(keys)])]

    def sort_again(second: np.ndarray) -> np.ndarray:
        its = order[alike]
        keys = rank[its] << 32 | second
        by_key = np.argsort(keys)
        order[alike] = its[by_key]
        return settle(keys[by_key])

    alike = settle(packed[order])
    beginning, rest = packed >> np.uint64(8 * max(0, 8 - length)), None
    alike = sort_again(np.where(left < 8, number, 0)[order[alike]])
    size = 8
    while True:
        if size <= length:  # two overlapping pieces cover the first `length` bytes
            beginning = rank.copy()
            rest = _shifted(beginning, length - size)
        if not len(alike):
            break
        alike = sort_again(rank[order[alike] + size])  # those alike are longer than `size`
        size *= 2
    fresh = np.append(True, beginning[order][1:] != beginning[order][:-1])
    if rest is not None:
        fresh[1:] |= rest[order][1:] != rest[order][:-1]
    return order, fresh


class RunIndex:
    """Index of `texts`, which hold no zero byte; `owners` says whose each text is."""

    def __init__(self, texts: list[bytes], owners: np.ndarray, length: int):
        self.length, self.texts = length, texts
        self.text = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
        suffixes, fresh = sort_suffixes(self.text, length)
        self.top = suffixes[0]  # where a match of no bytes stands
        before = self.text[suffixes - 1]
        self.heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))  # first row of each run
        self.symbols = before[self.heads]
        sizes = np.diff(np.append(self.heads, len(before)))
        totals = np.bincount(self.text, minlength=256)
        self.smaller = np.cumsum(totals) - totals
        # occurrences of a run's byte in the runs before it, and the runs of each byte
        by_symbol = np.argsort(self.symbols, kind="stable")
        self.seen = np.empty(len(sizes), np.int64)
        running = np.cumsum(sizes[by_symbol]) - sizes[by_symbol]
        self.seen[by_symbol] = running - self.smaller[self.symbols[by_symbol]]
        self.runs_of = by_symbol
        self.run_keys = self.symbols[by_symbol].astype(np.int64) * (len(self.heads) + 1) + by_symbol
        self.first_run = np.searchsorted(self.symbols[by_symbol], np.arange(257))
        self.sample_head, self.sample_tail = suffixes[self.heads], suffixes[self.heads + sizes - 1]
        self.tails = self.heads + sizes - 1
        # rows that share `length` bytes, and the smallest owner among them
        self.groups = np.flatnonzero(fresh)
        lengths = np.array([len(t) + 1 for t in texts])
        owner = np.repeat(np.asarray(owners, np.int64), lengths)
        self.group_owner = np.minimum.reduceat(owner[suffixes], self.groups)

    def common(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Length of the common beginning of suffixes, up to `length`."""
        found, going = np.zeros(len(one), np.int64), np.arange(len(one))
        for step in range(self.length):
            a, b = one[going] + step, other[going] + step
            inside = (a < len(self.text)) & (b < len(self.text))
            going = going[inside][self.text[a[inside]] == self.text[b[inside]]]
            if not len(going):
                break
            found[going] += 1
        return found

    def stream(self, patterns: list[bytes] | None = None) -> list[np.ndarray]:
        """For each start in each pattern the smallest owner of its next `length` bytes, or -1 where none has them.

        Without patterns the indexed texts themselves are streamed. Each starts at the row of its own end, from where
        every step back agrees, so that none ever jumps.
        """
        own = patterns is None
        patterns = self.texts if own else patterns
        sizes = np.array([len(p) for p in patterns], np.int64)
        ends = np.cumsum(sizes)
        data = np.frombuffer(b"".join(patterns), np.uint8)
        out = np.full(len(data), -1, np.int64)
        lanes = np.argsort(-sizes, kind="stable")
        row = np.arange(len(patterns)) if own else np.zeros(len(patterns), np.int64)
        matched = np.zeros(len(patterns), np.int64)
        place = ends + row if own else np.full(len(patterns), self.top)  # where in the text the match starts
        for step in range(1, int(sizes.max(initial=0)) + 1):
            lanes = lanes[:np.searchsorted(-sizes[lanes], -step, side="right")]
            symbol = data[ends[lanes] - step]
            at = row[lanes]
            run = np.searchsorted(self.heads, at, side="right") - 1
            off = np.flatnonzero(self.symbols[run] != symbol)
            if len(off):
                self._jump(lanes[off], symbol[off], run[off], row, matched, place)
                at = row[lanes]
                run[off] = np.searchsorted(self.heads, at[off], side="right") - 1
            known = self.symbols[run] == symbol
            row[lanes] = np.where(known, self.smaller[symbol] + self.seen[run] + at - self.heads[run], 0)
            matched[lanes] = np.where(known, matched[lanes] + 1, 0)
            place[lanes] = np.where(known, place[lanes] - 1, self.top)
            full = lanes[matched[lanes] >= self.length]
            group = np.searchsorted(self.groups, row[full], side="right") - 1
            out[ends[full] - step] = self.group_owner[group]
        return np.split(out, ends[:-1])

    def _jump(self, lanes: np.ndarray, symbol: np.ndarray, run: np.ndarray, row: np.ndarray, matched: np.ndarray, place: np.ndarray) -> None:
        """Move to the end of the nearest run of `symbol` that shares more with the match so far."""
        low, high = self.first_run[symbol], self.first_run[symbol.astype(int) + 1]
        following = self._next_run(symbol, run)
        best, match = np.full(len(lanes), -1, np.int64), place[lanes]
        for runs, there, rows, samples in ((following - 1, following > low, self.tails, self.sample_tail),
                                           (following, following < high, self.heads, self.sample_head)):
            use = np.flatnonzero(there)
            chosen = self.runs_of[runs[use]]
            shared = np.minimum(self.common(match[use], samples[chosen]), matched[lanes[use]])
            better = shared > best[use]
            use, chosen = use[better], chosen[better]
            best[use] = shared[better]
            row[lanes[use]], place[lanes[use]] = rows[chosen], samples[chosen]
        matched[lanes] = np.maximum(best, 0)

    def _next_run(self, symbol: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Index in `runs_of` of the first run of `symbol` after `run`."""
        return np.searchsorted(self.run_keys, symbol.astype(np.int64) * (len(self.heads) + 1) + run)
