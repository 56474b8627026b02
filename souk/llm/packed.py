"""Shuffle rows of plain numbers in a packed form.

A row of a few numbers takes several times their size on its way through a shuffle.
Here tasks sort what they have by key and send one row per range of keys, with each
column as one array. The bytes of an array are laid out by their place in the
number, so that the equal ones stand together and compress well.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from souk.llm.batches import limit_batches, tidy

HELD_ROWS = 500_000
Arrays = tuple[np.ndarray, ...]


def _pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def _unpack(payload: bytes, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(payload, np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _joined(parts: list[Arrays]) -> Arrays:
    return tuple(np.concatenate(column) for column in zip(*parts))


def exchange(df: DataFrame, produce: Callable[[pa.RecordBatch], Iterator[Arrays]], kinds: Sequence[type], combine: Callable[[Arrays], Arrays],
             finish: Callable[[Arrays], pa.RecordBatch], schema: str, ranges: int) -> DataFrame:
    """Bring the rows of `produce` together by key and hand them to `finish`, one range of keys at a time.

    The first array of `produce` holds the keys, evenly spread uint64 numbers. `combine` merges rows
    that may be merged early; it is called before rows are sent and whenever many have arrived, so that frequent keys take no more room than rare ones.
    """
    limit_batches(df)
    names = ["range", *[f"c{i}" for i in range(len(kinds))]]

    def send(held: list[Arrays]) -> pa.RecordBatch:
        columns = combine(_joined(held))
        order = np.argsort(columns[0])
        columns = [column[order] for column in columns]
        part = (columns[0] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
        packed = [pa.array([_pack(piece) for piece in np.split(column, starts[1:])] if len(starts) else [], pa.binary()) for column in columns]
        return pa.RecordBatch.from_arrays([pa.array(part[starts].astype(np.int64)), *packed], names=names)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Arrays] = []
        for batch in batches:
            for arrays in produce(batch):
                held.append(arrays)
                if sum(len(part[0]) for part in held) > HELD_ROWS:
                    yield send(held)
                    held = []
        if held:
            yield send(held)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, fresh, kept = None, [], 0, 0
        for batch in batches:
            for row in range(batch.num_rows):
                part = batch.column(0)[row].as_py()
                if part != at and held:
                    yield finish(combine(_joined(held)))
                    held, fresh, kept = [], 0, 0
                at = part
                held.append(tuple(_unpack(batch.column(i + 1)[row].as_py(), kind) for i, kind in enumerate(kinds)))
                fresh += len(held[-1][0])
                if fresh > max(HELD_ROWS, kept):  # no row is merged again before as many new ones have come
                    held, fresh = [combine(_joined(held))], 0
                    kept = len(held[0][0])
        if held:
            yield finish(combine(_joined(held)))

    return (df.mapInArrow(tidy(write), ", ".join(["range long", *[f"{name} binary" for name in names[1:]]]))
            .repartition("range").sortWithinPartitions("range").mapInArrow(tidy(read), schema))
