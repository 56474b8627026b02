"""Distributed running sums over a global order.

AUC, two-sample drift statistics and exact stratified splits need, for every
value, the total of all smaller values in its group. A plain ordered window
would put a whole group in one task. Instead the value range is cut at
approximate quantiles into buckets, each bucket is totalled (one small row
per bucket), the small table of bucket totals gives each bucket its offset,
and a window then runs within each bucket only. Bucket sizes stay balanced
whatever the skew of the groups, because the cut points follow the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def prefix_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                  sum_cols: Sequence[str], tie_cols: Sequence[str] = (),
                  buckets: int | None = None, next_value: bool = False) -> DataFrame:
    """Add `<c>_before` for each sum column: the total over rows of the same
    group that come strictly earlier in (order_col, *tie_cols) order.

    `order_col` must be numeric. With `next_value`, also add `next_<order_col>`:
    the smallest larger order value in the group (NULL for the last row).
    Rows with equal order values and no tie columns should be pre-aggregated
    by the caller, since their relative order is otherwise arbitrary. Each group
    is cut into `buckets` parts, by default as many as the session shuffles into;
    the result is the same for any number.
    """
    group_cols = list(group_cols)
    buckets = max(2, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    fractions = [i / buckets for i in range(1, buckets)]
    cut_points = F.percentile_approx(F.col(order_col).cast("double"), fractions, max(10_000, 20 * buckets))
    if group_cols:
        cuts = df.groupBy(*group_cols).agg(cut_points.alias("_cuts"))
        # one row of cut points per group: small whenever the groups are few
        keyed = df.join(F.broadcast(cuts), group_cols, "left")
    else:
        # a single set of cut points travels as a scalar subquery value
        keyed = df.withColumn("_cuts", df.agg(cut_points).scalar())
    # the number of cut points up to the value, found by halving
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(buckets.bit_length()))])
    value = F.col(order_col).cast("double")
    keyed = keyed.withColumn("_bucket", F.aggregate(steps, F.lit(0), lambda n, step: F.when(
        (n + step <= F.size("_cuts")) & (F.get("_cuts", n + step - 1) <= value), n + step).otherwise(n))).drop("_cuts")
    totals = keyed.groupBy(*group_cols, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sum_cols],
        F.min(order_col).alias("_bucket_min"))
    # one row per group and bucket; without groups this window holds only the buckets
    w_b = Window.partitionBy(*group_cols).orderBy("_bucket")
    before_b = w_b.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_t_{c}").over(before_b), F.lit(0)).alias(f"_o_{c}") for c in sum_cols],
        F.lead("_bucket_min").over(w_b).alias("_next_bucket_min"))
    joined = keyed.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(order_col, *tie_cols)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(before), F.lit(0))).alias(f"{c}_before")
          for c in sum_cols],
        *([F.coalesce(F.lead(order_col).over(w), F.col("_next_bucket_min"))
           .alias(f"next_{order_col}")] if next_value else []))
    return out
