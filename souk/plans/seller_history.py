"""What was known of each seller at the moment an order came in.

Only what happened before an order counts for it, so the columns can serve as
features of a model without telling it the future.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.timeline import state_before

UNDER_WAY = ("created", "approved", "invoiced", "processing", "shipped")
TRAILING_DAYS = 28


def seller_history_at_purchase(fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per order and seller: the seller's orders under way, revenue of the last 28 days and latest review score."""
    time, instant = "order_purchase_timestamp", F.expr("INTERVAL 1 MICROSECOND")
    end = F.col("order_delivered_customer_date")
    orders = fact.select("order_id", "seller_id", time, end, "order_status").distinct()
    pending = end.isNull() & F.col("order_status").isin(*UNDER_WAY)
    begun = orders.where(pending | (end > F.col(time)))

    nothing = F.lit(None).cast("struct<created:timestamp_ntz,worse:int>")
    no_price = F.lit(None).cast("decimal(20,2)")

    def entry(at, under_way=F.lit(None).cast("bigint"), revenue=no_price, review=nothing) -> Column:
        return F.struct(at.alias(time), under_way.alias("orders_under_way"), revenue.alias("revenue_28_days"), review.alias("last_review"))

    def changes_of(rows: DataFrame, *entries: Column) -> DataFrame:
        return rows.select("seller_id", F.inline(F.array(*entries)))

    sales = fact.groupBy("seller_id", time).agg(F.sum("price").cast("decimal(20,2)").alias("price"))
    # a change is seen by orders strictly after it: what ends at the moment of an order has ended for it; an end without time matches nothing
    every = changes_of(begun, entry(F.col(time), under_way=F.lit(1).cast("bigint")),
                       entry(end - instant, under_way=F.lit(-1).cast("bigint")))
    every = every.unionByName(changes_of(sales, entry(F.col(time), revenue=F.col("price")),
                                         entry(F.col(time) + F.expr(f"INTERVAL {TRAILING_DAYS} DAYS"),
                                               revenue=(-F.col("price")).cast("decimal(20,2)"))))
    created = F.col("review_creation_date")
    scored = orders.join(reviews.where(created.isNotNull()).select("order_id", created, "review_score"), "order_id")
    every = every.unionByName(changes_of(scored, entry(
        F.greatest(F.col(time), created), review=F.struct(created.alias("created"), (-F.col("review_score")).cast("int").alias("worse")))))
    state = state_before(orders.select("order_id", "seller_id", time).distinct(), every, "seller_id", time,
                         ["orders_under_way", "revenue_28_days"], "last_review")
    return state.select("order_id", "seller_id", time, "orders_under_way", F.col("revenue_28_days").cast("decimal(20,2)").alias("revenue_28_days"),
                        (-F.col("last_review.worse")).cast("smallint").alias("last_review_score"))
