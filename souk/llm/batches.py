"""Arrow-batch helpers shared by the text operators.

`add_columns` runs a function over the text column in Arrow batches and appends
what it returns; the rest of this module turns a batch of texts into flat numpy
arrays, so that words of many documents are found and hashed at once.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

CHUNK_BYTES = 1 << 19
BATCH_BYTES = 4 << 20

# ASCII letters A-Z lowered, every other byte as it is.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

# Word bytes of the two tokenisations: all but ASCII white space, and letters, digits and non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False


def limit_batches(df: DataFrame) -> None:
    """Let the session send texts to Python workers in batches of a few megabytes, so that neither side holds many long ones."""
    conf, name = df.sparkSession.conf, "spark.sql.execution.arrow.maxBytesPerBatch"
    if int(conf.get(name).rstrip("b")) > BATCH_BYTES:
        conf.set(name, f"{BATCH_BYTES}b")


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`run` for mapInArrow, after which the worker gives freed memory back: it stays alive between tasks, beside others."""
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # C libraries without it do so by themselves
            if trim:
                trim(0)

    return whole


def flat_utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offset of each text (n + 1 values). Null is empty."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def chunks(batch: pa.RecordBatch, text_col: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about `limit` bytes of text; a longer text stands alone."""
    if not batch.num_rows:
        return
    _, offsets = flat_utf8(batch.column(text_col))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def add_columns(df: DataFrame, fields: Sequence[StructField],
                compute: Callable[[pa.Array], Sequence[pa.Array]], text_col: str = "text") -> DataFrame:
    """Append columns computed from the text column, one value per row.

    Rows and other columns pass through unchanged. An input column that bears
    the name of an appended one is replaced by it.
    """
    names = [f.name for f in fields]
    if text_col.lower() in {n.lower() for n in names}:
        raise ValueError(f"{text_col} is the input; append under another name")
    limit_batches(df)
    kept = df.drop(*names)
    schema = StructType([*kept.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                arrays = compute(part.column(text_col))
                yield pa.RecordBatch.from_arrays([*part.columns, *arrays], names=schema.names)

    return kept.mapInArrow(tidy(run), schema)


def shielded(docs: DataFrame, names: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`work(docs)`, where columns of the caller that bear one of `names` step aside and come back unchanged."""
    taken = {name.lower() for name in names}
    aside = {column: f"_souk_aside_{column}" for column in docs.columns if column.lower() in taken}
    return work(docs.withColumnsRenamed(aside)).withColumnsRenamed({hidden: column for column, hidden in aside.items()})


def word_spans(data: np.ndarray, offsets: np.ndarray, word_byte: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the index of each text's first word (n + 1 values)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = word_byte[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    # words never run on from one text into the next
    full = offsets[1:] > offsets[:-1]
    first[offsets[:-1][full]] = inside[offsets[:-1][full]]
    last[offsets[1:][full] - 1] = inside[offsets[1:][full] - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=1)
def _powers() -> np.ndarray:
    return np.cumprod(np.full(1 << 16, 0x9E3779B97F4A7C15, dtype=np.uint64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (the finaliser of MurmurHash3)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, the same wherever the word stands."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    heads = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(heads, lengths)
    letters = data[place + np.repeat(starts, lengths)].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(letters * _powers()[place & 0xFFFF], heads)
    return mix(sums + lengths.astype(np.uint64))
