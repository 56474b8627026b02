"""Sorted key-value arrays in the shared folder, which workers map into memory.

A table of 64-bit keys and numbers is sorted over the cluster and written as one
file of plain arrays per range of keys. Workers open the files of the ranges that they
look up and touch only the pages they need, so no machine ever needs a whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.llm.batches import tidy
from souk.session import shared_path

ROWS_PER_FILE = 2_000_000
NUMPY_TYPES = {"bigint": np.int64, "int": np.int32, "smallint": np.int16, "tinyint": np.int8, "double": np.float64, "float": np.float32}


def _place(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a location as Spark names it."""
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    if "://" not in path:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


class MappedTable:
    """Names of a table's files and the first key of each; small, so it travels with the tasks that look keys up."""

    def __init__(self, files: list[tuple[int, str]], kinds: list[np.dtype]):
        self.files, self.kinds = sorted(files), kinds
        self.firsts = np.array([key for key, _ in self.files], np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Numbers of the int64 keys that the table has, and the values of each; a key with several rows comes as often."""
        order = np.argsort(keys)
        asked = keys[order]
        found, values = [order[:0]], [[np.zeros(0, kind)] for kind in self.kinds]
        starts = np.append(np.searchsorted(asked, self.firsts), len(asked)) if self.files else np.zeros(1, np.int64)
        for i in np.flatnonzero(np.diff(starts)):
            known, columns = _open(self.files[i][1], tuple(self.kinds))
            own = slice(starts[i], starts[i + 1])
            place = np.minimum(np.searchsorted(known, asked[own]), len(known) - 1)
            hit = known[place] == asked[own]
            place, asker = place[hit], order[own][hit]
            times = np.searchsorted(known, known[place], side="right") - place
            place = np.repeat(place - np.cumsum(times) + times, times) + np.arange(times.sum())
            found.append(np.repeat(asker, times))
            for held, column in zip(values, columns):
                held.append(column[place])
        return np.concatenate(found), [np.concatenate(held) for held in values]

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """The first value of each int64 key, or `default`."""
        out = np.full(len(keys), default, np.float64)
        found, values = self.find(keys)
        out[found] = values[0]
        return out


@lru_cache(maxsize=64)
def _open(path: str, kinds: tuple[np.dtype, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    system, name = _place(path)
    if isinstance(system, fs.LocalFileSystem):
        raw = np.memmap(name, np.uint8, "r")
    else:
        with system.open_input_file(name) as file:
            raw = np.frombuffer(file.read(), np.uint8)
    widths = [8, *[np.dtype(kind).itemsize for kind in kinds]]
    rows = len(raw) // sum(widths)
    edges = np.cumsum([0, *widths]) * rows
    # widest columns come first, so every array is aligned
    arrays = [raw[a:b].view(kind) for a, b, kind in zip(edges[:-1], edges[1:], [np.int64, *kinds])]
    return arrays[0], arrays[1:]


def write_mapped(table: DataFrame) -> MappedTable:
    """Write a table whose first column is the key, a long, and whose others are numbers, widest first."""
    folder = shared_path(table.sparkSession, "mapped", uuid.uuid4().hex)
    kinds = [np.dtype(NUMPY_TYPES[kind]) for _, kind in table.dtypes[1:]]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        columns = pa.Table.from_batches(held).columns
        system, name = _place(folder)
        system.create_dir(name)
        path = f"{name}/{uuid.uuid4().hex}"  # a repeated task writes a file of its own
        with system.open_output_stream(path) as file:
            for column, kind in zip(columns, [np.dtype(np.int64), *kinds]):
                file.write(column.to_numpy().astype(kind, copy=False).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array([columns[0][0].as_py()], pa.int64()), pa.array([f"{folder}/{path.rpartition('/')[2]}"])],
                                         names=["first", "path"])

    files = max(1, -(-table.count() // ROWS_PER_FILE))
    key = F.col(table.columns[0])
    rows = table.repartitionByRange(files, key).sortWithinPartitions(key).mapInArrow(tidy(write), "first long, path string").collect()
    return MappedTable([(row["first"], row["path"]) for row in rows], kinds)
