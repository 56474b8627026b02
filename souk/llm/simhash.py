"""Near-duplicates by SimHash, found with Golay-code keys.

Each text becomes a 64-bit fingerprint: a bit is set when over half the hashes of
its word shingles have it. Texts are linked when their fingerprints differ in at
most three bits.

To find these links without comparing all pairs, fingerprints get keys that close
ones share. The binary Golay code puts every 23-bit word within three bits of
exactly one codeword. Taking the codewords within three bits, and those within
four when the nearest is three away, gives one or six keys per word, and words
that differ in at most two bits always have one in common. A fingerprint has
four 16-bit blocks, of which three errors leave one intact. The other 48 bits
are two halves: either the first has at most two errors (the block and a codeword
of that half make the key) or it has all three, and then the second half is
intact (the block and that half make the key). Candidates are then verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from souk.llm.batches import add_columns, tidy
from souk.llm.components import connected_components
from souk.llm.mapped import write_mapped
from souk.llm.stored import stored

MAX_DISTANCE = 3
GOLAY = 0b101011100011  # generator polynomial of the (23, 12) code
SHINGLES_AT_ONCE = 100_000
FATE = "_souk_fate"


def fingerprint(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a text's word shingles; 0 for a text without words."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    total, count = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, count, SHINGLES_AT_ONCE):
        part = words[start:start + SHINGLES_AT_ONCE + shingle - 1]
        runs = zip(*[part[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
        digests = b"".join([xxhash.xxh64_digest(b" ".join(run), seed) for run in runs])
        bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
        total += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > count).tobytes(), "big")


@lru_cache(maxsize=1)
def golay_patterns() -> np.ndarray:
    """For each syndrome, up to six error patterns that lead to nearby codewords (-1: none)."""
    def syndrome(word: int) -> int:
        for bit in range(22, 10, -1):
            if word >> bit & 1:
                word ^= GOLAY << (bit - 11)
        return word

    each = [syndrome(1 << i) for i in range(23)]
    table = np.full((2048, 6), -1, np.int64)
    used = np.zeros(2048, int)
    weight = np.zeros(2048, int)
    for size in range(5):
        for bits in combinations(range(23), size):
            found = 0
            for bit in bits:
                found ^= each[bit]
            if size < 4:
                weight[found] = size
            elif weight[found] < 3:
                continue
            table[found, used[found]] = sum(1 << bit for bit in bits)
            used[found] += 1
    return table


@lru_cache(maxsize=1)
def _syndromes() -> np.ndarray:
    """Syndromes of all 23-bit words."""
    unit = [int(np.flatnonzero((golay_patterns() == 1 << i).any(axis=1))[0]) for i in range(23)]
    table = np.zeros(1, np.int16)
    for value in unit:
        table = np.concatenate([table, table ^ np.int16(value)])
    return table


def golay_keys(words: np.ndarray) -> np.ndarray:
    """Codeword indices (12 bits) of 23-bit words, six columns; -1 where there are fewer."""
    patterns = golay_patterns()[_syndromes()[words]]
    return np.where(patterns < 0, -1, (words[:, None] ^ patterns) >> 11)


def link_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of uint64 fingerprints, and for each key the index of its fingerprint."""
    keys, owners = [], []
    rows = np.arange(len(prints))
    for block in range(4):
        shift = np.uint64(16 * block)
        turned = (prints >> shift) | (prints << (np.uint64(64) - shift) if block else np.uint64(0))
        intact = (turned & np.uint64(0xFFFF)).astype(np.int64) | block << 16
        first = (turned >> np.uint64(16) & np.uint64(0x7FFFFF)).astype(np.int64)
        second = (turned >> np.uint64(40)).astype(np.int64)
        near = golay_keys(first)
        there = near >= 0
        keys += [(near << 18 | intact[:, None])[there], second << 18 | intact | 1 << 62]
        owners += [np.nonzero(there)[0], rows]
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(prints: np.ndarray, distance: int) -> Iterator[tuple[int, int]]:
    """Links that connect all fingerprints within `distance` bits of each other, one fewer than each group has."""
    left = np.unique(prints)
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            close = np.bitwise_count(left ^ at) <= distance
            for other in left[close]:
                yield int(at), int(other)
                frontier.append(other)
            left = left[~close]


def _signed(prints: np.ndarray) -> np.ndarray:
    return np.asarray(prints, np.uint64).view(np.int64)


def fingerprint_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all close fingerprints of a one-column table of distinct ones."""
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"keys are complete up to {MAX_DISTANCE} differing bits")

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch.column(0)).view(np.uint64)
            keys, owners = link_keys(values)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(_signed(values[owners]))], names=["key", "print"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def links(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            edges = np.flatnonzero(np.diff(keys)) + 1
            bounds = np.concatenate([[0], edges, [len(keys)]])
            found = [pair for i in np.flatnonzero(np.diff(bounds) > 1)
                     for pair in spanning_links(values[bounds[i]:bounds[i + 1]], distance)]
            pairs = np.array(found, np.uint64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(_signed(pairs[:, i].copy())) for i in (0, 1)], names=["a", "b"])

        for batch in batches:
            held_keys = np.concatenate([held_keys, np.asarray(batch.column(0))])
            held = np.concatenate([held, np.asarray(batch.column(1)).view(np.uint64)])
            if len(held_keys):  # the last key may go on in the next batch
                cut = int(np.searchsorted(held_keys, held_keys[-1]))
                yield links(held_keys[:cut], held[:cut])
                held_keys, held = held_keys[cut:], held[cut:]
        yield links(held_keys, held)

    return (prints.mapInArrow(tidy(keyed), "key long, print long").repartition("key").sortWithinPartitions("key")
            .mapInArrow(tidy(linked), "a long, b long").distinct())


def _fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """(id, text_key, print) per row."""
    def compute(texts: pa.Array) -> list[pa.Array]:
        values = [fingerprint(text.as_py(), shingle) for text in texts]
        return [pa.array(_signed(np.array(values, np.uint64)))]

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return stored(add_columns(rows, [StructField("print", LongType())], compute).select("id", "text_key", "print"))


def _groups(prints: DataFrame, distance: int) -> DataFrame:
    """(print, root) per fingerprint; linked ones have the same root."""
    distinct = prints.select("print").distinct()
    roots = stored(connected_components(fingerprint_links(distinct, distance)))
    return distinct.join(roots, distinct["print"] == roots["node"], "left").select("print", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, *, shingle: int = 3, distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) per row: the smallest id it is linked to, itself included.

    Links run through any number of documents. Texts without words share
    fingerprint zero and are linked like others. Rows with equal ids are
    separate documents; an empty table gives an empty result.
    """
    prints = _fingerprints(docs, shingle, id_col, text_col)
    groups = prints.groupBy("print").agg(F.min("id").alias("first")).join(_groups(prints, distance), "print")
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, *, shingle: int = 3, distance: int = MAX_DISTANCE, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One document of each group of near-duplicates: the one with the smallest id; columns stay as they are.

    Rows with equal ids but unlike texts are separate documents. Of rows with equal
    ids and texts one stays. Documents without an id all stay.
    """
    prints = _fingerprints(docs.where(F.col(id_col).isNotNull()), shingle, id_col, text_col)
    rows = prints.groupBy("id", "text_key", "print").agg(F.count(F.lit(1)).alias("times"))
    first = rows.groupBy("print").agg(F.min(F.struct("id", "text_key")).alias("first")).join(_groups(prints, distance), "print")
    stays = first.groupBy("root").agg(F.min("first").alias("stays"))
    # what is to be done with a row: 1 it goes, 2 one of several equal ones stays
    fate = F.when(F.struct("id", "text_key") != F.col("stays"), 1).when(F.col("times") > 1, 2)
    fates = stored(rows.join(first.join(stays, "root").select("print", "stays"), "print")
                   .select(F.xxhash64("id", "text_key").alias("key"), fate.cast("byte").alias("fate")).where("fate is not null"))
    table, repeated = write_mapped(fates), not fates.where("fate = 2").isEmpty()

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = table.get(batch.column(batch.num_columns - 1).to_numpy(), 0).astype(np.int64)
            yield batch.set_column(batch.num_columns - 1, FATE, pa.array(own))

    known = F.when(F.col(id_col).isNotNull(), F.xxhash64(F.col(id_col), F.xxhash64(text_col))).otherwise(0)
    keyed = docs.withColumn(FATE, known)
    decided = keyed.mapInArrow(tidy(decide), keyed.schema).where(F.col(id_col).isNull() | (F.col(FATE) != 1))
    if repeated:
        equal = F.col(id_col).isNotNull() & (F.col(FATE) == 2)
        decided = decided.where(~equal).unionAll(decided.where(equal).dropDuplicates([id_col, text_col]))
    return decided.select(*docs.columns)
