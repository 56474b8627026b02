"""Stored tables of one set of input files, rebuilt only when the inputs change.

The warehouse is built once and read many times, as any warehouse is: the
checked sources, the fact and the feature tables are written as Parquet under
the shared folder, under a key made from the input files (path, size and
modification time of each) and the library's code. A later job over the same,
unchanged inputs reads the stored table; changed inputs build it anew beside the
old one. Each write goes to a folder of its own, and a small pointer file names
it once it is complete, so a reader never sees half a table, on object stores
either, and a failed build leaves what was there readable.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession


def code_fingerprint() -> str:
    """Hash of the package's source, so that changed code never reads tables
    that older code stored. Works from a folder and from a zip file alike."""
    def sources(folder) -> Iterator[tuple[str, bytes]]:
        for item in sorted(folder.iterdir(), key=lambda i: i.name):
            if item.is_dir():
                yield from sources(item)
            elif item.name.endswith(".py"):
                yield item.name, item.read_bytes()

    h = hashlib.sha256()
    for name, text in sources(files("souk")):
        h.update(name.encode() + text)
    return h.hexdigest()


class TableStore:
    """Write-once tables under `root`, all of the version named by `key`."""

    def __init__(self, spark: SparkSession, root: str, key: str, input_bytes: int = 0):
        self.spark, self.root, self.key, self.input_bytes = spark, root.rstrip("/"), key, input_bytes
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def for_inputs(cls, spark: SparkSession, root: str, paths: Sequence[str]) -> TableStore:
        """The version that belongs to the present state of these files or folders."""
        entries, size = [], 0
        for path in paths:
            p = spark._jvm.org.apache.hadoop.fs.Path(path)
            fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
            if not fs.exists(p):
                entries.append([path, -1, -1])
                continue
            found = fs.listFiles(p, True)
            while found.hasNext():
                status = found.next()
                entries.append([status.getPath().toString(), status.getLen(), status.getModificationTime()])
                size += status.getLen()
        text = json.dumps(sorted(entries)) + code_fingerprint()
        return cls(spark, root, hashlib.sha256(text.encode("utf-8")).hexdigest()[:20], size)

    @classmethod
    def published(cls, spark: SparkSession, root: str) -> TableStore | None:
        """The version that was published last, or None."""
        key = cls(spark, root, "")._read_pointer("published")
        return cls(spark, root, key) if key else None

    def publish(self) -> None:
        """Make this version the one that `published` returns."""
        self._write_pointer("published", self.key)

    # Hadoop FileSystem calls through the session's JVM: they work for any
    # file system the cluster is configured for, not only local disks.
    def _fs(self, name: str):
        p = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return p, p.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _read_pointer(self, name: str) -> str:
        p, fs = self._fs(name)
        if not fs.exists(p):
            return ""
        stream = fs.open(p)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def _write_pointer(self, name: str, text: str) -> None:
        p, fs = self._fs(name)
        stream = fs.create(p, True)
        stream.writeBytes(text)
        stream.close()

    def read(self, name: str) -> DataFrame | None:
        """The stored table `name`, or None."""
        if name not in self._frames:
            folder = self._read_pointer(f"{name}/{self.key}/current")
            if not folder:
                return None
            self._frames[name] = self.spark.read.parquet(f"{self.root}/{name}/{self.key}/{folder}")
        return self._frames[name]

    def get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table `name`, building and storing it first if needed.

        Nothing stored is ever overwritten or removed. Two builders at once
        write to different folders, and either result is good.
        """
        if self.read(name) is None:
            folder = uuid.uuid4().hex
            build().write.parquet(f"{self.root}/{name}/{self.key}/{folder}")
            self._write_pointer(f"{name}/{self.key}/current", folder)
        return self.read(name)
