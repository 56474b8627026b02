"""Score texts with an interpolated modified Kneser-Ney model over words.

The model predicts each word of a text, and its end, from the two words before
it. Spark counts the word runs of the whole corpus and writes the counts and what
each context keeps back as sorted arrays that workers map into memory; so what
scoring needs grows with the corpus, but no task ever holds it. A word that was
never seen has the probability of its spelling, by a model of the same kind over
the bytes of the known words. A word-frequency score over the same words is kept
beside it as a yardstick.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from souk.llm.batches import LOWER, NOT_SPACE, add_columns, chunks, flat_utf8, hash_words, mix, word_spans
from souk.llm.mapped import MappedTable, write_mapped
from souk.llm.stored import stored

ORDER = 3
SPELLING_ORDER = 6
START = 1  # byte that stands before a text
END_WORD = 1  # key of the token that ends each text
START_WORD = 2  # key of what stands before a text
COUNT, TOTAL, BACKOFF, SINGLE = range(1, 5)  # what a key of the word model's table leads to
HELD_ROWS = 4_000_000


def byte_runs(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The run of `order` bytes that ends at each byte, packed into an integer, and each text's first one (n + 1 values)."""
    opening = bytes([START]) * (order - 1)
    streams = [opening + b" ".join([*(text.as_py() or "").encode().lower().split(), b" "]) for text in texts]
    data = np.frombuffer(b"".join(streams), np.uint8).astype(np.int64)
    packed = data.copy()
    for back in range(1, order):
        packed[back:] |= data[:-back] << 8 * back
    lengths = np.array([len(s) for s in streams], np.int64)
    heads = np.cumsum(lengths) - lengths
    real = np.ones(len(data), bool)
    for place in range(order - 1):
        real[heads + place] = False
    return packed[real], np.concatenate([[0], np.cumsum(lengths - order + 1)])


def word_keys(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], pa.Array]]:
    """Keys of all words, each text's first one (n + 1 values), and a function that spells words by number."""
    data, offsets = flat_utf8(texts)
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)

    def spell(numbers: np.ndarray) -> pa.Array:
        return pa.array([data[a:b].tobytes().decode() for a, b in zip(starts[numbers], ends[numbers])], pa.string())

    return hash_words(data, starts, ends).view(np.int64), first, spell


def word_runs(keys: np.ndarray, first: np.ndarray, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The `order` words that end at each token, oldest first, and the number of each word's token. A text's end is a token."""
    texts = np.arange(len(first) - 1)
    owner = np.repeat(texts, np.diff(first))
    stream = np.full(len(keys) + order * len(texts), START_WORD, np.int64)
    words = np.arange(len(keys)) + order * owner + order - 1
    ends = first[1:] + order * (texts + 1) - 1
    stream[words], stream[ends] = keys, END_WORD
    tokens = np.sort(np.concatenate([words, ends]))
    return [stream[tokens - back] for back in range(order - 1, -1, -1)], np.arange(len(keys)) + owner


def run_keys(words: list[np.ndarray], kind: int) -> np.ndarray:
    """One key for each run of words."""
    rolled = np.full(len(words[0]), kind, np.uint64)
    for word in words:
        rolled = mix(rolled * np.uint64(0x9E3779B97F4A7C15) + word.view(np.uint64))
    return rolled.view(np.int64)


def _count(docs: DataFrame, text_col: str, keys: Callable[[pa.Array], np.ndarray]) -> DataFrame:
    """(key, n) over the corpus; each task adds up what it holds before anything is shuffled."""
    def add_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        key, place = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        return key, np.bincount(place, np.concatenate([n for _, n in held]), len(key)).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in chunks(batch, text_col):
                held.append(np.unique(keys(part.column(text_col)), return_counts=True))
                if sum(len(k) for k, _ in held) > HELD_ROWS:
                    held = [add_up(held)]
                    if len(held[0][0]) > HELD_ROWS // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(x) for x in held.pop()], names=["key", "n"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in add_up(held)], names=["key", "n"])

    return docs.select(text_col).mapInArrow(run, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _discounts(table: DataFrame) -> tuple[float, float, float]:
    """What is taken off counts of one, two and more (Chen and Goodman's estimates, kept between 0.1 and the count)."""
    counts = {row["n"]: row["count"] for row in table.where("n <= 4").groupBy("n").count().collect()}
    n1, n2, n3, n4 = [max(counts.get(i, 0), 1) for i in range(1, 5)]
    y = n1 / (n1 + 2 * n2)
    return tuple(min(max(i - (i + 1) * y * more / these, 0.1), i - 0.1)
                 for i, these, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))


class SpellingModel:
    """Probabilities of the bytes of words."""

    def __init__(self, order: int, runs: MappedTable, backoffs: MappedTable):
        self.order, self.runs, self.backoffs = order, runs, backoffs

    def log_probability(self, packed: np.ndarray) -> np.ndarray:
        """log10 probability of each run's last byte after the bytes before it."""
        out, factor = np.zeros(len(packed)), np.ones(len(packed))
        left = np.arange(len(packed))
        for length in range(self.order, 0, -1):
            asked = packed[left] & (1 << 8 * length) - 1
            found = self.runs.get(asked | length << 56, -1.0)
            known = found >= 0
            out[left[known]] = np.log10(found[known] * factor[left[known]])
            left, asked = left[~known], asked[~known]
            if not len(left):
                return out
            factor[left] *= self.backoffs.get(asked >> 8 | length << 56, 1.0)
        out[left] = np.log10(factor[left] / 256)
        return out

    def spell(self, words: pa.Array) -> np.ndarray:
        """log10 probability of each word's spelling."""
        packed, first = byte_runs(words, self.order)
        return np.add.reduceat(self.log_probability(packed), first[:-1]) if len(words) else np.zeros(0)


def _key(length: int, run: Column) -> Column:
    return run.bitwiseOR(F.lit(length << 56))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionAll, parts)


def fit_spelling(docs: DataFrame, *, order: int = SPELLING_ORDER, text_col: str = "text") -> SpellingModel:
    """Count the bytes of all texts and write the model. Without texts all bytes are alike."""
    runs = stored(_count(docs, text_col, lambda texts: byte_runs(texts, order)[0]))
    tables = {order: runs}
    for length in range(order - 1, 0, -1):  # shorter runs count the different bytes seen before them
        tables[length] = (tables[length + 1].groupBy(F.col("key").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("key"))
                          .agg(F.count(F.lit(1)).alias("n")))
    shorter, backoffs, every = None, [], []
    for length in range(1, order + 1):
        table = tables[length]
        one, two, more = _discounts(table)
        cut = F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)
        before = F.shiftright("key", 8)
        contexts = table.groupBy(before.alias("context")).agg(F.sum("n").alias("total"), F.sum(cut).alias("kept_back"))
        contexts = contexts.select("context", "total", (F.col("kept_back") / F.col("total")).alias("backoff"))
        own = table.join(contexts, before == F.col("context"))
        if shorter is None:
            lower = F.lit(1 / 256)
        else:
            suffix = F.col("key").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1))
            own = own.join(shorter.toDF("suffix", "lower"), suffix == F.col("suffix"))
            lower = F.col("lower")
        shorter = stored(own.select("key", ((F.col("n") - cut) / F.col("total") + F.col("backoff") * lower).alias("p")))
        every.append(shorter.select(_key(length, F.col("key")), "p"))
        backoffs.append(contexts.select(_key(length, F.col("context")), "backoff"))

    return SpellingModel(order, write_mapped(_union(every)), write_mapped(_union(backoffs)))


class TextModel:
    """Tables of the word model: counts, totals and backoffs of word runs, and the probabilities of single words."""

    def __init__(self, order: int, table: MappedTable, discounts: dict[int, tuple[float, float, float]], unseen: float,
                 spelling: SpellingModel, words: MappedTable, train_tokens: int, vocabulary: int):
        self.order, self.table, self.discounts, self.unseen, self.spelling = order, table, discounts, unseen, spelling
        self.words, self.train_tokens, self.vocabulary = words, train_tokens, vocabulary

    def _get(self, words: list[np.ndarray], kind: int, default: float) -> np.ndarray:
        keys, place = np.unique(run_keys(words, kind), return_inverse=True)  # in order, so that few pages are touched
        return self.table.get(keys, default)[place]

    def log_probability(self, runs: list[np.ndarray], spelled: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """log10 probability of each run's last word after the words before it; `spelled` has that of spellings by run number."""
        out = self._get(runs[-1:], SINGLE, -1.0)
        unknown = np.flatnonzero(out < 0)
        out[unknown] = self.unseen  # times the spelling, which is added at the end: that of a long word is too small for a float
        left = np.arange(len(out))
        for length in range(2, self.order + 1):
            own = [words[left] for words in runs[-length:]]
            total = self._get(own[:-1], TOTAL, 0.0)
            seen = total > 0  # a longer context of an unseen one is unseen too
            left, total, own = left[seen], total[seen], [words[seen] for words in own]
            n = self._get(own, COUNT, 0.0)
            cut = np.array([0.0, *self.discounts[length]])[np.minimum(n, 3).astype(int)]
            out[left] = (n - cut) / total + self._get(own[:-1], BACKOFF, 0.0) * out[left]
        out = np.log10(out)
        out[unknown] += spelled(unknown)
        return out


def _keyed(table: DataFrame, words: list[str], values: dict[str, int]) -> DataFrame:
    """(key, value) for each row's run of words and each of its values, given with their kinds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [batch.column(word).to_numpy() for word in words]
            for name, kind in values.items():
                yield pa.RecordBatch.from_arrays([pa.array(run_keys(held, kind)), batch.column(name).cast(pa.float64())], names=["key", "value"])

    return table.select(*words, *values).mapInArrow(run, "key long, value double")


def _cut(discounts: tuple[float, float, float]) -> Column:
    one, two, more = discounts
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _count_runs(docs: DataFrame, text_col: str, names: list[str]) -> DataFrame:
    """(words, n) for all runs of words over the corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                keys, first, _ = word_keys(part.column(text_col))
                runs, _ = word_runs(keys, first, len(names))
                _, place, n = np.unique(run_keys(runs, COUNT), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([*[pa.array(words[place]) for words in runs], pa.array(n)], names=[*names, "n"])

    return (docs.select(text_col).mapInArrow(run, ", ".join(f"{name} long" for name in [*names, "n"]))
            .groupBy(*names).agg(F.sum("n").alias("n")))


def _vocabulary(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, spelling) of each word; a text's end is spelled as nothing."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, text_col):
                keys, _, spell = word_keys(part.column(text_col))
                keys, place = np.unique(keys, return_index=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(keys, END_WORD)), pa.concat_arrays([spell(place), pa.array([""])])],
                                                 names=["word", "spelling"])

    return docs.select(text_col).mapInArrow(run, "word long, spelling string").groupBy("word").agg(F.min("spelling").alias("spelling"))


def fit_model(docs: DataFrame, *, order: int = ORDER, text_col: str = "text") -> TextModel:
    """Count all texts and write the model. An empty corpus gives a model that knows spellings of equal bytes only."""
    names = [f"word{place}" for place in range(order)]
    table, entries, discounts = stored(_count_runs(docs, text_col, names)), [], {}
    for length in range(order, 1, -1):
        own = names[-length:]
        discounts[length] = _discounts(table)
        contexts = stored(table.groupBy(*own[:-1]).agg(F.sum("n").alias("total"), (F.sum(_cut(discounts[length])) / F.sum("n")).alias("backoff")))
        entries += [_keyed(table, own, {"n": COUNT}), _keyed(contexts, own[:-1], {"total": TOTAL, "backoff": BACKOFF})]
        table = stored(table.groupBy(*own[1:]).agg(F.count(F.lit(1)).alias("n")))  # shorter runs count the different words before them
    cut = _cut(_discounts(table))
    total, unseen = table.agg(F.sum("n"), F.sum(cut) / F.sum("n")).first()
    vocabulary = stored(_vocabulary(docs, text_col))
    spelling = fit_spelling(vocabulary, text_col="spelling")
    spelled = add_columns(vocabulary, [StructField("spelled", DoubleType())], lambda words: [pa.array(10 ** spelling.spell(words))], "spelling")
    singles = table.withColumnRenamed(names[-1], "word").join(spelled, "word")
    entries.append(_keyed(stored(singles.select("word", ((F.col("n") - cut) / F.lit(total or 1) + F.lit(unseen or 1.0) * F.col("spelled")).alias("p"))),
                          ["word"], {"p": SINGLE}))

    words = stored(_count(docs, text_col, lambda texts: word_keys(texts)[0]))
    texts = docs.count()
    ends = docs.sparkSession.createDataFrame([(END_WORD, texts)] if texts else [], "key long, n long")
    words = words.unionAll(ends)
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    return TextModel(order, write_mapped(_union(entries)), discounts, unseen or 1.0, spelling,
                     write_mapped(words.select("key", F.col("n").cast("double"))), tokens, kinds)


def score_texts(docs: DataFrame, model: TextModel, *, text_col: str = "text") -> DataFrame:
    """Append n_tokens, n_known, train_tokens, base_score, score and perplexity.

    Tokens are words and one end per text; known ones occur in the training
    texts. Both scores are log10 probabilities of the text; perplexity is per
    token. Null counts as empty.
    """
    names = ("n_tokens", "n_known", "train_tokens")
    fields = [*[StructField(n, LongType()) for n in names],
              *[StructField(n, DoubleType()) for n in ("base_score", "score", "perplexity")]]

    def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
        run = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        return run[first[1:]] - run[first[:-1]]

    def compute(texts: pa.Array) -> list[pa.Array]:
        keys, first, spell = word_keys(texts)
        counts = model.words.get(np.append(keys, END_WORD), 0.0)
        weight = model.train_tokens + 0.1 * (model.vocabulary + 1)
        logs = np.log10((counts + 0.1) / weight)
        tokens = np.diff(first) + 1
        base = sums(logs[:-1], first) + logs[-1]
        known = sums(counts[:-1] > 0, first).astype(np.int64) + int(counts[-1] > 0)
        runs, token_of = word_runs(keys, first, model.order)

        def spelled(unknown: np.ndarray) -> np.ndarray:
            words = np.searchsorted(token_of, unknown)
            ends = runs[-1][unknown] == END_WORD  # only where no text was counted
            out = np.empty(len(unknown))
            out[ends] = model.spelling.spell(pa.array([""]))[0]
            out[~ends] = model.spelling.spell(spell(words[~ends]))
            return out

        score = sums(model.log_probability(runs, spelled), first + np.arange(len(first)))
        return [pa.array(tokens), pa.array(known), pa.array(np.full(len(tokens), model.train_tokens, np.int64)),
                pa.array(base), pa.array(score), pa.array(10 ** np.minimum(-score / tokens, 300))]

    return add_columns(docs, fields, compute, text_col)
