"""Score text quality with learned subword embeddings.

Words, pairs of words and runs of three to five bytes are hashed into a table of
vectors. A text is the average of its vectors, a softmax layer turns it into the
probability of good quality, and both are trained by stochastic gradient descent
on labelled texts. Since the average and the layer are linear, scoring looks up
one number per feature, for all texts of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField

from souk.llm.batches import NOT_SPACE, add_columns, flat_utf8, hash_words, mix, shielded, tidy, word_spans

BITS = 18
RUN_LENGTHS = (3, 4, 5)
REPEATED = np.uint64(0xD6E8FEB86659FD93)  # one feature for all pairs of equal words


def features(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Groups of features: hashed table rows, and for each text the index of its first one (n + 1 values)."""
    data, offsets = flat_utf8(texts)
    shift = np.uint64(64 - BITS)
    starts, ends, first = word_spans(data, offsets, NOT_SPACE)
    words = hash_words(data, starts, ends)
    pairs = mix(words[:-1] * np.uint64(3) + words[1:]) if len(words) else words
    pairs[words[:-1] == words[1:]] = REPEATED
    pairs = np.append(pairs, words[-1:])  # as many as words; the pair that a text's last word opens is left out below
    last = first[1:][first[1:] > first[:-1]] - 1
    pairs[last] = words[last]
    groups = [((words >> shift).astype(np.int32), first), ((pairs >> shift).astype(np.int32), first)]
    letters = data.astype(np.uint32)
    rolled = letters.copy()
    for length in range(2, max(RUN_LENGTHS) + 1):
        if len(data) < length:
            break
        rolled = rolled[:len(data) - length + 1] * np.uint32(0x01000193) + letters[length - 1:]
        if length in RUN_LENGTHS:
            ids = ((rolled * np.uint32(0x9E3779B1)) ^ np.uint32(length * 0x2545F491 & 0xFFFFFFFF)) >> np.uint32(32 - BITS)
            inside = np.ones(len(ids), bool)  # no run reaches into the next text
            for back in range(1, length):
                edge = offsets[1:-1] - back
                inside[edge[(edge >= 0) & (edge < len(ids))]] = False
            kept = np.concatenate([[0], np.cumsum(inside)])
            groups.append((ids[inside].astype(np.int32), kept[np.minimum(offsets, len(ids))]))
    return groups


class QualityModel:
    """One weight per table row: the difference the row makes to the softmax output."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights.astype(np.float32), float(bias)

    def score(self, texts: pa.Array) -> np.ndarray:
        total, count = np.zeros(len(texts)), np.zeros(len(texts))
        for ids, first in features(texts):
            sums = np.concatenate([[0.0], np.cumsum(self.weights[ids], dtype=np.float64)])
            total += sums[first[1:]] - sums[first[:-1]]
            count += np.diff(first)
        return 1 / (1 + np.exp(-(total / np.maximum(count, 1) + self.bias)))


def train(examples: list[tuple[np.ndarray, np.ndarray, int]], dim: int = 8, epochs: int = 12, rate: float = 0.5,
          seed: int = 11) -> QualityModel:
    """Gradient descent over (table rows, shares, label) of labelled texts, in a seeded order."""
    rng = np.random.default_rng(seed)
    table = rng.uniform(-1 / dim, 1 / dim, (1 << BITS, dim))
    layer, bias = rng.uniform(-1, 1, (dim, 2)), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(examples)):
            ids, shares, label = examples[i]
            mean = shares @ table[ids]
            out = mean @ layer + bias
            error = np.exp(out - out.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= step * np.outer(mean, error)
            bias -= step * error
            # rows are distinct; the factor makes up for the small share of each
            table[ids] -= step * np.outer(shares * min(len(ids), 200), back)
    return QualityModel(table @ (layer[:, 1] - layer[:, 0]), bias[1] - bias[0])


def fit_quality(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                max_rows: int = 4000, seed: int = 5) -> QualityModel:
    """Train on at most `max_rows` labelled documents, chosen by a seeded hash of their id.

    `labels` holds (doc_id, quality); unlabelled rows are left out and of several
    labels for an id the largest counts. Without any labels every text scores 0.5.
    """
    chosen = (labels.where(F.col("quality").isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col)
              .agg(F.max("quality").alias("_label")).orderBy(F.xxhash64(F.lit(seed), id_col), id_col).limit(max_rows))

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, shares = [], []
        for i in range(len(texts)):
            every = np.concatenate([group for group, _ in features(texts[i:i + 1])])
            rows, counts = np.unique(every, return_counts=True)
            ids.append(rows)
            shares.append((counts / max(1, len(every))).astype(np.float32))
        return [pa.array(ids, pa.list_(pa.int32())), pa.array(shares, pa.list_(pa.float32()))]

    labelled = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).dropDuplicates([id_col])
    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = [(key, ids.values.to_numpy(), shares.values.to_numpy(), int(label))
                    for batch in batches for key, ids, shares, label in zip(
                        batch.column("_key").to_pylist(), batch.column("_ids"), batch.column("_shares"), batch.column("_label").to_pylist())
                    if len(ids.values)]
        if examples:  # in an order that does not depend on how the rows arrive
            model = train([example[1:] for example in sorted(examples, key=lambda e: e[0])])
            yield pa.RecordBatch.from_arrays([pa.array([model.weights.tobytes()]), pa.array([model.bias])], names=["weights", "bias"])

    # one task trains on the bounded sample, and the driver gets the finished weights only
    rows = add_columns(labelled, [StructField("_ids", ArrayType(IntegerType())), StructField("_shares", ArrayType(FloatType()))],
                       compute, text_col).select(F.col(id_col).cast("string").alias("_key"), "_ids", "_shares", "_label")
    trained = rows.repartition(1).mapInArrow(tidy(learn), "weights binary, bias double").collect()
    if not trained:
        return QualityModel(np.zeros(1 << BITS), 0.0)
    return QualityModel(np.frombuffer(trained[0]["weights"], np.float32), trained[0]["bias"])


def score_quality(docs: DataFrame, model: QualityModel, *, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """Append score (0 to 1, higher is better) and predicted (1 from `threshold` on). Empty texts get the model's prior."""
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number per table row

    def compute(texts: pa.Array) -> list[pa.Array]:
        scores = shared.value.score(texts)
        return [pa.array(scores), pa.array((scores >= threshold).astype(np.int32))]

    return add_columns(docs, [StructField("score", DoubleType()), StructField("predicted", IntegerType())], compute, text_col)


def keep_good(docs: DataFrame, model: QualityModel, *, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """The documents that the model does not reject, with their columns as they are."""
    return shielded(docs, ("score", "predicted"), lambda rows: (
        score_quality(rows, model, threshold=threshold, text_col=text_col).where("predicted = 1").select(*rows.columns)))
