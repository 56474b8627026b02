"""Feature tables for the three models, built on the fact and dimensions."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions import days_between, haversine_km
from souk.plans.warehouse import Warehouse

ROLLUP_COLUMNS = [
    "order_id", "customer_id", "seller_id", "order_purchase_timestamp",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_price",
    "order_freight_value", "item_count", "order_total_payment_value", "payment_methods_count",
    "max_installments", "product_category_name_en",
]

DELIVERY_FEATURE_COLUMNS = [
    "order_id", "customer_id", "seller_id", "month", "day_of_week", "is_weekend",
    "customer_state", "seller_state", "seller_customer_distance_km", "order_price",
    "order_freight_value", "item_count", "order_total_payment_value", "payment_methods_count",
    "max_installments", "product_category_name_en", "is_late",
]


def delivered_order_rollup(fact: DataFrame) -> DataFrame:
    """One row per order delivered (status exactly 'delivered') with a delivery time."""
    return order_rollup(fact.where((F.col("order_status") == "delivered")
                                   & F.col("order_delivered_customer_date").isNotNull()))


def order_rollup(items: DataFrame) -> DataFrame:
    """One row per order of the given fact rows.

    The first seller and the first category are separate minimums, so they may
    come from different items. Payment columns are constant per order, so their
    maximum is the order's value.
    """
    # an order has one customer, so its items also meet when placed by customer, where the rows then stay for the join with the customers
    return (items.repartition("customer_id")
            .groupBy("order_id", "customer_id", "order_purchase_timestamp",
                     "order_delivered_customer_date", "order_estimated_delivery_date")
            .agg(F.min("seller_id").alias("seller_id"),
                 F.sum("price").cast("decimal(20,2)").alias("order_price"),
                 F.sum("freight_value").cast("decimal(20,2)").alias("order_freight_value"),
                 F.count(F.lit(1)).alias("item_count"),
                 F.max("order_total_payment_value").alias("order_total_payment_value"),
                 F.max("payment_methods_count").alias("payment_methods_count"),
                 F.max("max_installments").alias("max_installments"),
                 F.min("product_category_name_en").alias("product_category_name_en"))
            .select(*ROLLUP_COLUMNS))


def delivery_delay_features(rollup: DataFrame, customers: DataFrame, sellers: DataFrame,
                            centroids: DataFrame) -> DataFrame:
    """Rollup rows with calendar fields, both states, distance and `is_late`.

    Calendar fields are computed from the purchase date directly: the date
    dimension spans every purchase day, so the join it replaces could never
    miss and would only add a shuffle.
    """
    day = F.to_date("order_purchase_timestamp")
    dow = F.dayofweek(day) - 1
    cust = customers.select("customer_id", F.col("state").alias("customer_state"),
                            F.col("zip_code_prefix").alias("customer_zip"))
    sell = sellers.select("seller_id", F.col("state").alias("seller_state"),
                          F.col("zip_code_prefix").alias("seller_zip"))
    cz = centroids.select(F.col("zip_code_prefix").alias("customer_zip"),
                          F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    sz = centroids.select(F.col("zip_code_prefix").alias("seller_zip"),
                          F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    joined = (rollup.join(cust, "customer_id", "left")
              .join(sell, "seller_id", "left")
              .join(cz, "customer_zip", "left")
              .join(sz, "seller_zip", "left"))
    return joined.select(
        "order_id", "customer_id", "seller_id",
        F.month(day).alias("month"), dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        "customer_state", "seller_state",
        haversine_km("s_lat", "s_lng", "c_lat", "c_lng").alias("seller_customer_distance_km"),
        "order_price", "order_freight_value", "item_count", "order_total_payment_value",
        "payment_methods_count", "max_installments", "product_category_name_en",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
        .cast("int").alias("is_late"),
        # kept for the review features and the monthly reports; dropped by callers
        "order_purchase_timestamp", "order_delivered_customer_date",
        "order_estimated_delivery_date")


def with_outcome(delivery: DataFrame) -> DataFrame:
    """Append how the delivery went: days from purchase, days after the estimate, and whether it was late."""
    return delivery.withColumns({
        "delivery_days": days_between("order_purchase_timestamp", "order_delivered_customer_date"),
        "delivery_delta_days": days_between("order_estimated_delivery_date", "order_delivered_customer_date"),
        "was_late": F.col("is_late")})


def review_features(delivery: DataFrame, reviews: DataFrame) -> DataFrame:
    """Delivery features of reviewed orders with durations and the lowest score.

    Reviews are reduced to one row per order before the join (map-side
    combined), so an order with many reviews cannot fan out the features.
    """
    lowest = reviews.groupBy("order_id").agg(F.min("review_score").alias("review_score"))
    joined = with_outcome(delivery).join(lowest, "order_id", "inner")
    return joined.select(
        *DELIVERY_FEATURE_COLUMNS[:16], "delivery_days", "delivery_delta_days", "was_late", "review_score",
        (F.col("review_score") <= 2).cast("int").alias("is_negative_review"),
        "order_purchase_timestamp")


def weekly_demand(fact: DataFrame) -> DataFrame:
    """Per Monday-based week and non-NULL English category: orders, items, revenue."""
    return (fact.where(F.col("product_category_name_en").isNotNull())
            .groupBy(F.date_trunc("week", F.col("order_date")).cast("date").alias("week_start"),
                     "product_category_name_en")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count(F.lit(1)).alias("items_sold"),
                 F.sum("price").cast("decimal(20,2)").alias("revenue")))


class Features:
    """Feature tables over one warehouse, built lazily."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse

    @cached_property
    def delivered_order_rollup(self) -> DataFrame:
        return delivered_order_rollup(self.wh.fact_orders)

    @cached_property
    def _delivery_wide(self) -> DataFrame:
        return self.wh.stored("delivery_features", lambda: delivery_delay_features(
            self.delivered_order_rollup, self.wh.dim_customer, self.wh.dim_seller,
            self.wh.zip_centroids))

    @cached_property
    def ml_delivery_delay_features(self) -> DataFrame:
        return self._delivery_wide.select(*DELIVERY_FEATURE_COLUMNS)

    def delivery_with_times(self) -> DataFrame:
        """Delivery features plus the purchase, delivered and estimated times."""
        return self._delivery_wide

    @cached_property
    def _review_wide(self) -> DataFrame:
        return self.wh.stored("review_features", lambda: review_features(
            self._delivery_wide, self.wh.sources["order_reviews"]))

    @cached_property
    def ml_review_features(self) -> DataFrame:
        return self._review_wide.drop("order_purchase_timestamp")

    def review_with_times(self) -> DataFrame:
        return self._review_wide

    @cached_property
    def ml_weekly_demand_features(self) -> DataFrame:
        return self.wh.stored("weekly_demand", lambda: weekly_demand(self.wh.fact_orders))
