"""Row-level operators: keep-last de-duplication and dense surrogate ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def keep_last(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """One row per key: the row with the largest `order_col`.

    Written as a `max_by` aggregate rather than a ranking window, so Spark
    combines map-side and a key holding a large share of all rows never lands
    whole in one task. Rows tying on `order_col` must be copies.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order_col)).alias("_row")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def with_dense_id(df: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Append a dense id `start .. start + n - 1`, each value used once.

    Two passes and no single-partition window: the first counts rows per
    input partition (one small row each), a tiny window turns the counts into
    offsets, and the second adds each row's index within its partition. The
    input must recompute identically (a table scan does), which also makes a
    rerun on the same files give the same numbers.
    """
    tagged = df.withColumn("_mid", F.monotonically_increasing_id())
    pid = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)).alias("_offset"))
    row_in_part = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    numbered = (tagged.withColumn("_pid", pid)
                .join(F.broadcast(offsets), "_pid")
                .withColumn(name, (F.col("_offset") + row_in_part + F.lit(start)).cast("bigint")))
    return numbered.select(name, *df.columns)
