"""Document fingerprints sensitive to edit distance (order min-hash).

Every run of `k` words is numbered by its occurrence in the text and hashed with
that number, so a repeated passage counts as often as it stands there. The
hashes lie on a circle. From each of `slots` fixed points on it the next `picks`
runs are selected, put back into the order in which they stand in the text and
hashed together. Two fingerprints agree in a slot only where the texts share
the same runs in the same order, so moving a passage lowers the likeness even
when the set of words stays the same.

The fingerprint is one SQL expression over one text: it needs no shuffle and no
Python, whatever the table looks like.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

POSITION_BITS = 24
LOW = (1 << POSITION_BITS) - 1
DIGITS = 4


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and hand it to `body`."""
    return F.element_at(F.transform(F.array(value), lambda bound: body(bound)), 1)


def _with_position(hashed: Column, position: Column) -> Column:
    """A hash in the high bits, the place in the text in the low ones."""
    return hashed.bitwiseAND(F.lit(~LOW)).bitwiseOR(position.cast("bigint").bitwiseAND(F.lit(LOW)))


def _search(holds: Callable[[Column], Column]) -> Column:
    """The largest n for which `holds(n)` is true, if it is true for all smaller n too; else 0."""
    steps = F.array(*[F.lit(1 << b) for b in reversed(range(POSITION_BITS))])
    return F.aggregate(steps, F.lit(0), lambda n, step: F.when(holds(n + step), n + step).otherwise(n))


def _runs(words: Column, k: int) -> Column:
    joined = F.array(_with_position(F.xxhash64(F.array_join(words, " ")), F.lit(0)))
    each = F.transform(F.sequence(F.lit(0), F.size(words) - k),
                       lambda i: _with_position(F.xxhash64(*[words[i + j] for j in range(k)]), i))
    return F.when(F.size(words) < k, joined).otherwise(each)


def _number_occurrences(runs: Column) -> Column:
    """Hash each run again with the number of equal runs before it in the text."""
    def earlier(x: Column, i: Column) -> Column:
        def equal(n: Column) -> Column:  # in the sorted array equal runs are neighbours, in text order
            return (i >= n) & (F.shiftright(F.get(runs, i - n), POSITION_BITS) == F.shiftright(x, POSITION_BITS))
        return F.when(equal(F.lit(1)), _search(equal)).otherwise(F.lit(0))

    return F.transform(runs, lambda x, i: _with_position(
        F.xxhash64(F.shiftright(x, POSITION_BITS), earlier(x, i)), x))


def _slot(numbered: Column, point: Column, picks: int) -> Column:
    """Hash of the `picks` runs that follow `point` on the circle, in text order."""
    def pick(first: Column) -> Column:
        chosen = F.transform(F.array(*[F.lit(j) for j in range(picks)]),
                             lambda j: F.get(numbered, (first + j) % F.size(numbered)))
        in_text = F.sort_array(F.transform(chosen, lambda c: F.struct(
            c.bitwiseAND(F.lit(LOW)).alias("place"), F.shiftright(c, POSITION_BITS).alias("run"))))
        return F.xxhash64(F.transform(in_text, lambda c: c["run"]))

    before = _search(lambda n: (n <= F.size(numbered)) & (F.get(numbered, n - 1) < point))
    return F.lpad(F.lower(F.hex(_let(before, pick).bitwiseAND(F.lit((1 << 4 * DIGITS) - 1)))), DIGITS, "0")


def order_minhash(text: Column, k: int = 3, slots: int = 64, picks: int = 2) -> Column:
    """Fingerprint of `slots` times four hexadecimal digits.

    Null counts as empty. A text of fewer than `k` words is one run; a text of
    fewer than `picks` runs selects the ones it has more than once. Equal texts
    have equal fingerprints. Places are kept modulo 2^24 words.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    points = F.array(*[F.lit(-(1 << 63) + i * ((1 << 64) // slots)) for i in range(slots)])
    return _let(words, lambda w: _let(F.sort_array(_runs(w, k)), lambda runs: _let(
        F.sort_array(_number_occurrences(runs)),
        lambda numbered: F.array_join(F.transform(points, lambda p: _slot(numbered, p, picks)), ""))))


def likeness(left: Column, right: Column) -> Column:
    """Share of slots in which two fingerprints agree, 0 to 1. Null if either is null."""
    slots = F.floor(F.length(left) / DIGITS).cast("int")
    agreeing = F.filter(F.sequence(F.lit(0), slots - 1), lambda i: (
        F.substring(left, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(right, i * DIGITS + 1, F.lit(DIGITS))))
    return F.size(agreeing) / F.when(left.isNotNull() & right.isNotNull(), slots)
