"""Tell the languages of a text, also of one that mixes several.

Each language has a distribution over hashed runs of three bytes. A text is seen
as a mixture: expectation-maximisation estimates what share of its runs each
language contributes. Starting from the single best language, each other one
joins if it raises the likelihood by more than a penalty that grows with the
length of the text, so stray names or quotes do not count as languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from souk.llm.batches import LOWER, add_columns, chunks, flat_utf8, tidy

BITS = 15
# Bytes that are neither letters nor part of non-ASCII characters count as blanks.
CLEAN = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint32)


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed runs of three bytes, case and marks ignored; runs of blanks are left out."""
    clean = np.full(len(data) + 2, CLEAN[32])  # blanks around the text, so that its first and last letter count
    clean[1:-1] = CLEAN[data]
    packed = clean[:-2] << 16 | clean[1:-1] << 8 | clean[2:]
    packed = packed[(clean[1:-1] != 32) | ((clean[:-2] != 32) & (clean[2:] != 32))]
    return (packed * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)


class LanguageModel:
    def __init__(self, names: list[str], counts: np.ndarray, penalty: float = 3.0):
        self.names, self.penalty = names, penalty
        smoothed = counts + 0.5
        self.share = (smoothed / smoothed.sum(axis=1, keepdims=True)).T.copy()

    def _mixture(self, chances: np.ndarray, counts: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
        """Shares of the languages (columns) that explain the runs best, and their log likelihood."""
        shares = np.full(chances.shape[1], 1 / chances.shape[1])
        for _ in range(rounds):
            weighted = chances * shares
            new = (counts / weighted.sum(axis=1)) @ weighted / counts.sum()
            moved, shares = np.abs(new - shares).max(), new
            if moved < 0.002:
                break
        return shares, float(counts @ np.log(chances @ shares))

    def languages(self, text: bytes) -> list[tuple[str, float]]:
        """The text's languages with their shares, largest first."""
        found = np.bincount(trigrams(np.frombuffer(text, np.uint8)), minlength=1 << BITS)
        runs = np.flatnonzero(found)
        if not len(runs) or not self.names:
            return []
        counts, chances = found[runs].astype(float), self.share[runs]
        alone = counts @ np.log(chances)
        chosen, shares, best = [int(alone.argmax())], np.ones(1), float(alone.max())
        price = self.penalty * np.log(counts.sum() + 1)
        full, _ = self._mixture(chances, counts)
        for other in np.argsort(-full, kind="stable"):  # the likeliest further languages first
            if int(other) in chosen:
                continue
            trial = [*chosen, int(other)]
            new, likelihood = self._mixture(chances[:, trial], counts)
            if likelihood - best > price:
                chosen, shares, best = trial, new, likelihood
        return sorted(((self.names[i], float(s)) for i, s in zip(chosen, shares)), key=lambda x: (-x[1], x[0]))


def fit_languages(docs: DataFrame, *, lang_col: str = "lang", text_col: str = "text") -> LanguageModel:
    """Count the runs of all texts with a language. Only one number per language and table row reaches the driver."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in chunks(batch, text_col):
                data, offsets = flat_utf8(part.column(text_col))
                for i, lang in enumerate(part.column(lang_col).to_pylist()):
                    runs = trigrams(data[offsets[i]:offsets[i + 1]])
                    if lang not in totals:
                        totals[lang] = np.zeros(1 << BITS, np.int64)
                    totals[lang] += np.bincount(runs, minlength=1 << BITS)
        for lang, found in totals.items():
            runs = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(runs), pa.string()), pa.array(runs), pa.array(found[runs])],
                                             names=["lang", "run", "n"])

    rows = (docs.where(F.col(lang_col).isNotNull()).select(lang_col, text_col).mapInArrow(tidy(count), "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(rows.column("lang").to_pylist()))
    counts = np.zeros((len(names), 1 << BITS))
    place = {name: i for i, name in enumerate(names)}
    counts[[place[x] for x in rows.column("lang").to_pylist()], rows.column("run").to_numpy()] = rows.column("n").to_numpy()
    return LanguageModel(names, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, *, text_col: str = "text") -> DataFrame:
    """Append lang_pred, score (its share of the text) and languages (all that were found, largest first).

    A null text or one without letters is `und` with score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = [StructField("lang_pred", StringType()), StructField("score", DoubleType()),
              StructField("languages", ArrayType(StringType()))]

    def compute(texts: pa.Array) -> list[pa.Array]:
        found = []
        for text in texts:
            text = text.as_py()
            found.append(shared.value.languages(text.encode()) if text and any(map(str.isalpha, text)) else [])
        return [pa.array([f[0][0] if f else "und" for f in found]), pa.array([f[0][1] if f else 0.0 for f in found]),
                pa.array([[name for name, _ in f] for f in found], pa.list_(pa.string()))]

    return add_columns(docs, fields, compute, text_col)
