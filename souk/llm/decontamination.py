"""Find benchmark wording in documents with generalised suffix automata.

The benchmark's items are dealt into parts of bounded size, and the items of a
part go into one automaton over their words. A document runs through it word by
word: the automaton always knows how many of the latest words stand in some item,
so every run of `window` words that an item contains is found, wherever it
stands, in one pass over the text.

Hashes of all windows tell beforehand which parts a document may share wording
with. Only those documents are sent on, to tasks that each build the automaton of
their part; what the parts find is put together per text. So neither the driver
nor a task ever holds the whole benchmark.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from souk.llm.batches import add_columns, chunks, flat_utf8, hash_words, mix, shielded, tidy, word_spans
from souk.llm.mapped import MappedTable, write_mapped
from souk.llm.stored import stored

# Words are runs of letters, digits and non-ASCII bytes; everything else separates them.
SEPARATED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
                  for c in range(256))
LETTERS = np.frombuffer(SEPARATED, np.uint8)
NOT_BLANK = np.arange(256) != 32
WORD = re.compile(rb"[^ ]+")
PIECE_WORDS = 10_000
RESULT = ("n_words", "n_hit", "n_items", "items_sha256", "contaminated", "hit_spans")


def words_of(text: str | None) -> list[bytes]:
    return text.encode().translate(SEPARATED).split() if text else []


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and each text's first one (n + 1 values)."""
    data, offsets = flat_utf8(texts)
    data = LETTERS[data]
    starts, ends, first = word_spans(data, offsets, NOT_BLANK)
    return hash_words(data, starts, ends), first


def window_hashes(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of `size` words."""
    count = max(len(words) - size + 1, 0)
    rolled = np.full(count, size, np.uint64)
    for place in range(size):
        rolled = rolled * np.uint64(0x9E3779B97F4A7C15) + words[place:place + count]
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))[:count]
    whole = np.arange(count) + size <= first[1:][owner]
    return mix(rolled[whole]).view(np.int64), owner[whole]


class BenchmarkAutomaton:
    """Suffix automaton of word sequences that knows which items hold a matched window."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int = 10):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(str(i), words) for i, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.owners: dict[int, set[str]] = defaultdict(set)  # state of a full window: items that hold it
        self.whole: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))  # shorter items by length
        for item, words in items:
            if len(words) < window:
                self.whole[self._walk(words)][len(words)].add(item)
                continue
            for state, matched in self.stream(words):
                if matched >= window:
                    self.owners[self.cut(state)].add(item)
        self.owners, self.whole = dict(self.owners), {s: dict(x) for s, x in self.whole.items()}

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:  # another item went this way
            old = self.next[last][word]
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new = len(self.next)
        self.next.append({})
        self.length.append(self.length[last] + 1)
        self.link.append(0)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state >= 0:
            old = self.next[state][word]
            self.link[new] = old if self.length[old] == self.length[state] + 1 else self._split(state, word, old)
        return new

    def _split(self, state: int, word: bytes, old: int) -> int:
        copy = len(self.next)
        self.next.append(dict(self.next[old]))
        self.length.append(self.length[state] + 1)
        self.link.append(self.link[old])
        self.link[old] = copy
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _walk(self, words: list[bytes]) -> int:
        state = 0
        for word in words:
            state = self.next[state][word]
        return state

    def cut(self, state: int) -> int:
        """The state of the last `window` words of a longer match."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def stream(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """For each word the state and length of the longest match that ends there."""
        state, matched, follow = 0, 0, self.next
        for word in words:
            step = follow[state].get(word)
            while step is None and state:
                state = self.link[state]
                matched = self.length[state]
                step = follow[state].get(word)
            state, matched = (0, 0) if step is None else (step, matched + 1)
            yield state, matched

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words (start, end) covered by windows of some item, and those items."""
        runs: list[tuple[int, int]] = []
        items: set[str] = set()

        def cover(start: int, end: int) -> None:
            while runs and runs[-1][1] >= start:
                start = min(start, runs.pop()[0])
            runs.append((start, end))

        for place, (state, matched) in enumerate(self.stream(words), 1):
            if matched >= self.window:
                items |= self.owners[self.cut(state)]
                cover(place - self.window, place)
            if matched and self.whole:
                while state > 0:
                    for length, names in self.whole.get(state, {}).items():
                        if length <= matched:
                            items |= names
                            cover(place - length, place)
                    state = self.link[state]
        return runs, items


class WindowParts:
    """Tells which parts of a benchmark share a window with a text; small, so it travels with the tasks."""

    def __init__(self, part_of: MappedTable, sizes: list[int], parts: int):
        self.part_of, self.sizes, self.parts = part_of, sizes, parts

    def parts_of(self, texts: pa.Array) -> list[tuple[int, int]]:
        """Pairs of text number and part that share a window."""
        words, first = word_hashes(texts)
        pairs = set()
        for size in self.sizes:
            key, owner = window_hashes(words, first, size)
            for place in range(self.parts):
                part = self.part_of.get(key ^ place, -1.0)
                found = part >= 0
                key, owner = key[found], owner[found]
                if not len(key):
                    break
                pairs.update(zip(owner.tolist(), part[found].astype(int).tolist()))
        return sorted(pairs)


class Benchmark:
    """A benchmark's items (item_id, text) in parts of about `part_words` words, and which parts hold each window."""

    def __init__(self, items: DataFrame, window: int = 10, part_words: int = 200_000):
        self.window = window

        def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for item, text in zip(*batch.columns):
                    words = words_of(text.as_py())
                    # pieces of a long item overlap, so that each window is whole in one of them
                    for start in range(0, max(len(words) - window + 1, min(len(words), 1)), PIECE_WORDS):
                        piece = words[start:start + PIECE_WORDS + window - 1]
                        yield pa.RecordBatch.from_pydict({"item": [str(item.as_py())], "start": [start], "n": [len(piece)],
                                                          "text": [b" ".join(piece).decode()]})

        pieces = stored(items.select("item_id", "text").mapInArrow(tidy(cut), "item string, start long, n long, text string"))
        total, sizes = pieces.agg(F.coalesce(F.sum("n"), F.lit(0)), F.collect_set(F.least("n", F.lit(window)))).first()
        self.parts, self.sizes = max(1, -(-total // part_words)), sorted(sizes)
        self.pieces = pieces.withColumn("part", F.pmod(F.xxhash64("item", "start"), F.lit(self.parts)))
        self.lookup = WindowParts(self._part_of(), self.sizes, self.parts)

    def _part_of(self) -> MappedTable:
        """Window hash to part; further parts that hold the window follow under the hash with its lowest bits changed."""
        window, sizes = self.window, self.sizes

        def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                words, first = word_hashes(batch.column("text"))
                lengths, part = np.minimum(np.diff(first), window), batch.column("part").to_numpy()
                for size in sizes:
                    key, owner = window_hashes(words, first, size)
                    own = lengths[owner] == size
                    yield pa.RecordBatch.from_arrays([pa.array(key[own]), pa.array(part[owner[own]])], names=["key", "part"])

        held = (self.pieces.select("text", "part").mapInArrow(tidy(windows), "key long, part long").groupBy("key")
                .agg(F.collect_set("part").alias("parts")).select("key", F.posexplode("parts").alias("place", "part")))
        return write_mapped(stored(held.select(F.col("key").bitwiseXOR(F.col("place").cast("long")), F.col("part").cast("double"))))


def _find(texts: DataFrame, benchmark: Benchmark) -> DataFrame:
    """What each text (text_key, text) with benchmark wording shares with the items, one row per text_key."""
    window, parts, lookup = benchmark.window, benchmark.parts, benchmark.lookup
    # several tasks share the documents of a part when there are few parts
    shares = -(-int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")) // parts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent = set()  # copies need no second search
        for batch in batches:
            for part in chunks(batch, "text"):
                keys = part.column("text_key").to_pylist()
                rows = []
                for i, number in lookup.parts_of(part.column("text")):
                    if (keys[i], number) not in sent:
                        sent.add((keys[i], number))
                        rows.append((number * shares + keys[i] % shares, keys[i], None, part.column("text")[i].as_py()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, items, known = None, [], None
        for batch in batches:
            rows = []
            for cell, key, item, text in zip(*[batch.column(n) for n in names]):
                if cell != at:
                    at, items, known = cell, [], None
                if key.as_py() is None:  # a part's items come before its texts
                    items.append((item.as_py(), words_of(text.as_py())))
                    continue
                known = known or BenchmarkAutomaton(items, window)
                runs, found = known.hits(words_of(text.as_py()))
                if runs:
                    rows.append((key.as_py(), runs, sorted(found)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), spans, pa.list_(pa.string())])],
                                                 names=["text_key", "runs", "items"])

    def join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged, hits = [], []
            for runs in batch.column("runs").to_pylist():
                joined: list[list[int]] = []
                for start, end in sorted(runs):
                    if joined and start <= joined[-1][1]:
                        joined[-1][1] = max(end, joined[-1][1])
                    else:
                        joined.append([start, end])
                merged.append(joined)
                hits.append(sum(end - start for start, end in joined))
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(hits, pa.int64()), batch.column("n_items"),
                                              batch.column("items_sha256"), pa.array(merged, spans)],
                                             names=["text_key", "n_hit", "n_items", "items_sha256", "hit_spans"])

    names, kinds = ["cell", "text_key", "item", "text"], [pa.int64(), pa.int64(), pa.string(), pa.string()]
    spans = pa.list_(pa.list_(pa.int64()))
    schema = "cell long, text_key long, item string, text string"
    opening = F.col("part") * shares
    items = benchmark.pieces.select(F.explode(F.sequence(opening, opening + (shares - 1))).alias("cell"),
                                    F.lit(None).cast("long").alias("text_key"), "item", "text")
    found = (texts.mapInArrow(tidy(choose), schema).unionAll(items).repartition("cell")
             .sortWithinPartitions("cell", F.col("text_key").asc_nulls_first())
             .mapInArrow(tidy(search), "text_key long, runs array<array<long>>, items array<string>")
             .groupBy("text_key").agg(F.flatten(F.collect_set("runs")).alias("runs"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    return stored(found.select("text_key", "runs", F.size("items").cast("long").alias("n_items"),
                               F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
                  .mapInArrow(tidy(join_runs), "text_key long, n_hit long, n_items long, items_sha256 string, hit_spans array<array<long>>"))


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame | Benchmark, *, window: int = 10, text_col: str = "text") -> DataFrame:
    """Append what each document shares with the benchmark's items (item_id, text).

    n_words, n_hit (words inside some window), n_items and items_sha256 (items
    with a window in the document), contaminated (n_hit > 0) and hit_spans
    (word runs, start and end). An item shorter than the window counts as one
    window; items and documents without words match nothing. Repeated items
    count once by id. The benchmark may be of any size.
    """
    if isinstance(benchmark, DataFrame):
        benchmark = Benchmark(benchmark, window)
    kept = docs.drop(*RESULT)
    key = F.xxhash64(text_col)
    found = _find(docs.select(key.alias("text_key"), F.col(text_col).alias("text")), benchmark)
    counted = add_columns(kept, [StructField("n_words", LongType())], lambda texts: [pa.array(np.diff(word_hashes(texts)[1]))], text_col)
    none = {"n_hit": F.lit(0).cast("long"), "n_items": F.lit(0).cast("long"), "items_sha256": F.lit(hashlib.sha256().hexdigest()),
            "hit_spans": F.array().cast("array<array<long>>")}
    marked = counted.join(found.withColumnRenamed("text_key", "_souk_text_key"), key == F.col("_souk_text_key"), "left")
    marked = marked.withColumns({name: F.coalesce(name, value) for name, value in none.items()})
    return marked.withColumn("contaminated", F.col("n_hit") > 0).select(*kept.columns, *RESULT)


def without_words(text: str, spans: list[list[int]]) -> str:
    """The text without these runs of words (start, end)."""
    data, kept, at = text.encode(), b"", 0
    places = [m.span() for m in WORD.finditer(data.translate(SEPARATED))]
    for start, end in spans:
        kept += data[at:places[start][0]]
        at = places[end - 1][1]
        while (not kept or kept[-1:].isspace()) and data[at:at + 1].isspace():
            at += 1
    return (kept + data[at:]).decode()


def _cut(marked: DataFrame, text_col: str) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                texts = [without_words(text.as_py(), spans.as_py()) if len(spans) else text.as_py()
                         for text, spans in zip(part.column(text_col), part.column("hit_spans"))]
                place = part.schema.get_field_index(text_col)
                yield part.set_column(place, part.schema.field(place), pa.array(texts, part.schema.field(place).type))

    return marked.mapInArrow(tidy(cut), marked.schema)


def decontaminate(docs: DataFrame, benchmark: DataFrame | Benchmark, *, max_coverage: float = 0.5, window: int = 10,
                  text_col: str = "text") -> DataFrame:
    """Cut benchmark wording out of the texts; other columns stay, whatever their names.

    Documents of which more than the share `max_coverage` is benchmark wording go as a whole.
    """
    if isinstance(benchmark, DataFrame):
        benchmark = Benchmark(benchmark, window)
    return shielded(docs, RESULT, lambda rows: _decontaminate(rows, benchmark, max_coverage, text_col))


def _decontaminate(docs: DataFrame, benchmark: Benchmark, max_coverage: float, text_col: str) -> DataFrame:
    marked = mark_benchmark_text(docs, benchmark, text_col=text_col)
    kept = marked.where(F.col("n_hit") <= F.col("n_words") * max_coverage)
    left = _cut(kept, text_col).select(*docs.columns)
    # words on both sides of a cut may make up benchmark wording that was not there before
    joints = _find(_cut(kept.where("contaminated"), text_col).select(F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text")), benchmark)
    return left if joints.isEmpty() else _decontaminate(stored(left), benchmark, max_coverage, text_col)
