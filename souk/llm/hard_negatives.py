"""Mine hard negatives: rows of another label that an anchor resembles almost as much as its positives.

Each positive of an anchor opens a window of scores below its own in which
negatives are hard but not doubtful. The windows of an anchor overlap. Their upper
limits split the scores into disjoint slots, and the best rows of every slot are
enough for all windows: a window's rows are the best of its own slot and the slots
below it, cut off at its lower limit.

Anchors are taken in blocks of a fixed size. A block travels to all tasks; each task
passes its rows by it and keeps the best few per anchor and slot, so what is
shuffled depends on the anchors and not on the pairs compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from souk.llm.stored import stored

ANCHORS_PER_BLOCK = 4096
ROWS_PER_TASK = 25_000  # at least, as long as the table's own partitions are smaller
CELLS = 1 << 18  # scores held at a time
LOWEST = np.iinfo(np.int64).min
BEST = "anchor_id long, slot int, score long, row_id long"


def whole_vectors(column: pa.Array, scale: int) -> np.ndarray:
    """Rows of floor(scale * x); shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width))
    out[np.arange(width) < lengths[:, None]] = values
    return out


def products(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered vectors."""
    width = min(one.shape[1], other.shape[1])
    one, other = one[:, :width], other[:, :width]
    if np.abs(one).max(initial=0) * np.abs(other).max(initial=0) * width < 2 ** 53:
        return (one @ other.T).astype(np.int64)
    return one.astype(np.int64) @ other.astype(np.int64).T


class SlotBest:
    """The best `keep` rows of each anchor and slot among all rows seen.

    `limits` holds each anchor's upper limits from high to low. A score's slot is the number of
    limits that it does not exceed; slot 0 lies above all of them and is dropped.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray, limits: np.ndarray, keep: int, same_label: bool):
        self.ids, self.vectors, self.labels, self.limits = ids, vectors, labels, limits
        self.keep, self.same_label = keep, same_label
        self.held = np.zeros((4, 0), np.int64)  # anchor, slot, score, row id
        self.least = np.full((len(ids), limits.shape[1] + 1), LOWEST)  # a lower score is not among the best

    def add(self, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray) -> None:
        step = max(1, CELLS // max(1, len(self.ids)))
        for start in range(0, len(ids), step):
            part = slice(start, start + step)
            scores = products(self.vectors, vectors[part])
            slots = np.zeros(scores.shape, np.int64)
            for limit in self.limits.T:
                slots += scores <= limit[:, None]
            wanted = (slots > 0) & (scores >= np.take_along_axis(self.least, slots, axis=1))
            wanted &= (self.labels[:, None] == labels[part]) == self.same_label
            wanted &= self.ids[:, None] != ids[part]
            anchor, row = np.nonzero(wanted)
            if len(anchor):
                fresh = np.stack([anchor, slots[anchor, row], scores[anchor, row], ids[part][row]])
                self._keep_best(np.concatenate([self.held, fresh], axis=1))

    def _keep_best(self, rows: np.ndarray) -> None:
        anchor, slot, score, row_id = rows
        rows = rows[:, np.lexsort((row_id, -score, slot, anchor))]
        group = rows[0] * self.least.shape[1] + rows[1]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        full = rows[:, place == self.keep - 1]
        self.least[full[0], full[1]] = full[2]
        self.held = rows[:, place < self.keep]


def _best(rows: DataFrame, anchors: tuple[np.ndarray, ...], limits: np.ndarray, keep: int, same_label: bool, scale: int) -> DataFrame:
    """The best rows per anchor and slot over all of `rows` (id, vector, label), with their place among them."""
    shared = rows.sparkSession.sparkContext.broadcast((*anchors, limits))  # ANCHORS_PER_BLOCK rows or so

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = SlotBest(*shared.value, keep, same_label)
        for batch in batches:
            best.add(batch.column(0).to_numpy(), whole_vectors(batch.column(1), scale), batch.column(2).to_numpy())
        anchor, slot, score, row_id = best.held
        yield pa.RecordBatch.from_arrays([pa.array(best.ids[anchor]), pa.array(slot.astype(np.int32)), pa.array(score), pa.array(row_id)],
                                         names=["anchor_id", "slot", "score", "row_id"])

    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "row_id")
    return rows.mapInArrow(search, BEST).withColumn("place", F.row_number().over(order)).where(F.col("place") <= keep)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, *, positives: int = 5, negatives: int = 10, lower: int = 30, upper: int = 90,
                        scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows for which `is_anchor` holds.

    Components become whole numbers floor(scale * x), and scores are inner products. An
    anchor's positives are its best rows of the same label. The negatives of each are the
    best rows of other labels that score from `lower` to `upper` percent of it.
    Higher scores come first, equal ones by smaller id.

    Rows without id, label or vector, or with a component that is null or not finite, take
    no part. Shorter vectors are filled up with zeros. Repeated rows each count as partners, but a
    row never is one of an anchor with its own id; of several anchors with equal ids the one
    with the smallest label and vector counts. An anchor without positives has no rows.
    """
    infinite = F.lit(float("inf"))
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinite))
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    columns = [F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).cast("long").alias("label")]
    anchors = stored(usable.where(is_anchor).select(*columns).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")))
    compared = usable.select(*columns).coalesce(max(1, rows.count() // ROWS_PER_TASK))

    blocks = max(1, -(-anchors.count() // ANCHORS_PER_BLOCK))
    found = [_mine_block(compared, anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block), positives, negatives, lower, upper, scale)
             for block in range(blocks)]
    return reduce(DataFrame.unionAll, found)


def _mine_block(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, lower: int, upper: int, scale: int) -> DataFrame:
    block = anchors.select("id", "row.vector", "row.label").toArrow().combine_chunks()
    ids, labels = (block.column(name).to_numpy() for name in ("id", "label"))
    vectors = whole_vectors(pa.concat_arrays(block.column("vector").chunks), scale) if len(ids) else np.zeros((0, 0))
    own = (ids, vectors, labels)

    partners = stored(_best(rows, own, np.full((len(ids), 1), np.iinfo(np.int64).max), positives, True, scale))
    limits = np.full((len(ids), positives), LOWEST)
    table, order = partners.select("anchor_id", "place", "score").toArrow(), np.argsort(ids)
    at = order[np.searchsorted(ids[order], table.column("anchor_id").to_numpy())] if len(ids) else order
    limits[at, table.column("place").to_numpy() - 1] = table.column("score").to_numpy() * upper // 100

    best = (_best(rows, own, limits, negatives, False, scale).groupBy("anchor_id")  # a few rows per slot
            .agg(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "row_id", "slot"))).alias("best")))
    # a positive's window begins with its own slot and runs on through the lower ones
    window = F.slice(F.filter("best", lambda row: row["slot"] >= F.col("place")), 1, negatives)
    hard = F.filter(window, lambda row: -row["below"] * 100 >= F.col("score") * lower)
    return stored(partners.join(best, "anchor_id").select("anchor_id", F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
                                                          F.posexplode(hard).alias("rank", "row"))
                  .select("anchor_id", "positive_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("row.row_id").alias("negative_id"),
                          "positive_score", (-F.col("row.below")).alias("negative_score")))
