"""Business reports over the fact, dimensions and feature tables.

Revenue is always the sum of item prices: freight is excluded and every order
status counts, cancelled orders included. Top-k reports break ties on the
group key (NULL last), so their rows are deterministic; Spark plans each as a
partial aggregate followed by TakeOrderedAndProject.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.functions.columns import mean_half_up

SECONDS_PER_DAY = 86_400


def _revenue_and_orders():
    return (F.count_distinct("order_id").alias("orders"),
            F.sum("price").cast("decimal(20,2)").alias("revenue"))


def top_categories_by_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """The n English categories (NULL is a group) with the highest revenue."""
    return (fact.groupBy("product_category_name_en").agg(*_revenue_and_orders())
            .orderBy(F.desc("revenue"), F.asc_nulls_last("product_category_name_en"))
            .limit(n))


def category_revenue_in_year(fact: DataFrame, year: int = 2023, n: int = 10) -> DataFrame:
    """top_categories_by_revenue over purchases in one calendar year.

    The year is a date range on order_date, which Parquet statistics can prune
    when the fact is stored sorted or partitioned by date.
    """
    lo, hi = f"{year}-01-01", f"{year + 1}-01-01"
    in_year = fact.where((F.col("order_date") >= F.lit(lo).cast("date"))
                         & (F.col("order_date") < F.lit(hi).cast("date")))
    return top_categories_by_revenue(in_year, n)


def monthly_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and distinct orders per calendar month of purchase."""
    return (fact.join(dates.select("date_day", "year", "month"),
                      fact["order_date"] == dates["date_day"])
            .groupBy("year", "month")
            .agg(F.sum("price").cast("decimal(20,2)").alias("revenue"),
                 F.count_distinct("order_id").alias("orders"))
            .orderBy("year", "month"))


def top_sellers_by_revenue(fact: DataFrame, sellers: DataFrame, n: int = 10) -> DataFrame:
    """The n sellers with the highest revenue, with their state."""
    per_seller = fact.groupBy("seller_id").agg(*_revenue_and_orders())
    return (per_seller.join(sellers.select("seller_id", F.col("state").alias("seller_state")),
                            "seller_id")
            .select("seller_id", "seller_state", "orders", "revenue")
            .orderBy(F.desc("revenue"), F.asc_nulls_last("seller_id"))
            .limit(n))


def _avg_days(start: str, end: str):
    """Mean of (end - start) in days from an exact integer sum of seconds,
    rounded half up to one decimal."""
    secs = F.timestamp_diff("SECOND", F.col(start), F.col(end)).cast("decimal(38,0)")
    return mean_half_up(F.sum(secs) * 10, F.count(secs) * SECONDS_PER_DAY, 1).cast("decimal(10,1)")


def delivery_days_by_state(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery days per customer state, counted per item."""
    delivered = fact.where(F.col("order_delivered_customer_date").isNotNull())
    return (delivered.join(customers.select("customer_id", F.col("state").alias("customer_state")),
                           "customer_id")
            .groupBy("customer_state")
            .agg(_avg_days("order_purchase_timestamp", "order_delivered_customer_date")
                 .alias("avg_delivery_days"),
                 F.count(F.lit(1)).alias("delivered_orders"))
            .orderBy(F.desc_nulls_first("avg_delivery_days"), "customer_state"))


def delivery_days_by_category(fact: DataFrame) -> DataFrame:
    """Mean purchase-to-delivery days per English category, counted per item."""
    delivered = fact.where(F.col("order_delivered_customer_date").isNotNull())
    return (delivered.groupBy("product_category_name_en")
            .agg(_avg_days("order_purchase_timestamp", "order_delivered_customer_date")
                 .alias("avg_delivery_days"),
                 F.count(F.lit(1)).alias("items")))


def orders_by_status(fact: DataFrame) -> DataFrame:
    """Distinct orders per exact status text, among orders with items."""
    return fact.groupBy("order_status").agg(F.count_distinct("order_id").alias("orders"))


def customers_by_state(customers: DataFrame, n: int = 10) -> DataFrame:
    """The n states with the most customer rows (one row is one order)."""
    return (customers.groupBy("state").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), F.asc_nulls_last("state"))
            .limit(n))


def order_value_by_payment_methods(fact: DataFrame) -> DataFrame:
    """Mean order payment total by number of distinct payment types.

    The fact repeats the payment columns on every item, so it is first reduced
    to one row per order (a map-side combined aggregate, not a window).
    """
    per_order = fact.groupBy("order_id").agg(
        F.max("payment_methods_count").alias("payment_methods_count"),
        F.max("order_total_payment_value").alias("order_total_payment_value"))
    return (per_order.groupBy("payment_methods_count")
            .agg(mean_half_up(F.sum("order_total_payment_value") * 100, F.count("order_total_payment_value"), 2)
                 .cast("decimal(20,2)")
                 .alias("avg_order_value"),
                 F.count(F.lit(1)).alias("orders"))
            .orderBy(F.asc_nulls_last("payment_methods_count")))


def best_selling_categories(fact: DataFrame, n: int = 5) -> DataFrame:
    """The n English categories with the most items sold."""
    return (fact.where(F.col("product_category_name_en").isNotNull())
            .groupBy("product_category_name_en").agg(F.count(F.lit(1)).alias("items_sold"))
            .orderBy(F.desc("items_sold"), "product_category_name_en")
            .limit(n))


def review_score_by_lateness(review_features: DataFrame) -> DataFrame:
    """Mean lowest review score and negative share, late against on time."""
    return (review_features.groupBy("was_late")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 F.avg(F.col("is_negative_review").cast("double")).alias("negative_share"))
            .orderBy("was_late"))


def category_review_scores(review_features: DataFrame) -> DataFrame:
    """Per English category: reviewed delivered orders, score, negative and late shares."""
    return (review_features.groupBy("product_category_name_en")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.avg(F.col("review_score").cast("double")).alias("avg_score"),
                 F.avg(F.col("is_negative_review").cast("double")).alias("negative_share"),
                 F.avg(F.col("was_late").cast("double")).alias("late_share")))


def seller_scorecard(fact: DataFrame, sellers: DataFrame, delivery_features: DataFrame,
                     review_features: DataFrame) -> DataFrame:
    """Per seller: revenue, orders, late share of delivered orders, mean review score.

    Each input is aggregated to one row per seller before the joins, so the
    joins move one small row per seller however skewed the sellers are.
    """
    sales = fact.groupBy("seller_id").agg(*_revenue_and_orders())
    delivery = delivery_features.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(F.col("is_late").cast("double")).alias("late_share"))
    reviews = review_features.groupBy("seller_id").agg(
        F.avg(F.col("review_score").cast("double")).alias("avg_review_score"))
    return (sales.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(delivery, "seller_id", "left")
            .join(reviews, "seller_id", "left")
            .select("seller_id", "seller_state", "orders", "revenue",
                    F.coalesce("delivered_orders", F.lit(0)).alias("delivered_orders"),
                    "late_share", "avg_review_score"))


def late_rate_by_route(delivery_features: DataFrame) -> DataFrame:
    """Late share and mean distance per seller state to customer state route."""
    return (delivery_features.groupBy("seller_state", "customer_state")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("is_late").cast("bigint").alias("late_orders"),
                 F.avg("seller_customer_distance_km").alias("avg_distance_km"))
            .select("seller_state", "customer_state", "orders", "late_orders",
                    (F.col("late_orders") / F.col("orders")).alias("late_share"),
                    "avg_distance_km"))


def monthly_late_share(delivery_with_times: DataFrame) -> DataFrame:
    """Late share per purchase month and the mean delay of late orders in days."""
    delay = F.timestamp_diff("MICROSECOND", F.col("order_estimated_delivery_date"),
                             F.col("order_delivered_customer_date")) / F.lit(86_400_000_000.0)
    return (delivery_with_times
            .groupBy(F.year("order_purchase_timestamp").alias("year"),
                     F.month("order_purchase_timestamp").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("is_late").cast("bigint").alias("late_orders"),
                 F.avg(F.when(F.col("is_late") == 1, delay)).alias("avg_delay_days"))
            .select("year", "month", "orders", "late_orders",
                    (F.col("late_orders") / F.col("orders")).alias("late_share"),
                    "avg_delay_days")
            .orderBy("year", "month"))


def repeat_customers_by_state(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per state: customer rows, people homed there, and people who ordered again.

    A person's home state is that of their earliest purchase (ties to the
    smaller customer_id), found with a map-side combined `min_by` rather than
    a ranking window, so one very active person stays cheap.
    """
    rows = customers.join(orders.select("customer_id", "order_purchase_timestamp"),
                          "customer_id")
    people = rows.groupBy("customer_unique_id").agg(
        F.min_by(F.col("customer_state"),
                 F.struct("order_purchase_timestamp", "customer_id")).alias("state"),
        F.count(F.lit(1)).alias("n_orders"))
    per_state_people = people.groupBy("state").agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("n_orders") >= 2).alias("repeat_people"))
    per_state_rows = rows.groupBy(F.col("customer_state").alias("state")).agg(
        F.count(F.lit(1)).alias("customer_rows"))
    return (per_state_rows.join(per_state_people, "state", "full")
            .select("state", F.coalesce("customer_rows", F.lit(0)).alias("customer_rows"),
                    F.coalesce("people", F.lit(0)).alias("people"),
                    F.coalesce("repeat_people", F.lit(0)).alias("repeat_people"),
                    (F.col("repeat_people") / F.col("people")).alias("repeat_share")))


def payment_type_mix(payments: DataFrame) -> DataFrame:
    """Per payment type: orders using it, payments, value paid and its share
    of all value paid; `not_defined` is a type like any other."""
    per_type = payments.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("payments"),
        F.sum("payment_value").cast("decimal(20,2)").alias("value"))
    total = payments.agg(F.sum("payment_value")).scalar()
    return per_type.select("payment_type", "orders", "payments", "value",
                           (F.col("value").cast("double") / total.cast("double"))
                           .alias("value_share"))


def executive_metrics(fact: DataFrame, customers: DataFrame, delivery: DataFrame,
                      reviews: DataFrame) -> DataFrame:
    """Key figures by month, customer state and category, with every subtotal.

    `grouped_by` names the dimensions a row is grouped by ('' for the grand
    total), which tells a missing category from a subtotal. Items are first
    summed up per order and category, then per order: in both, an order counts
    once per group, so only customers need a distinct count.
    """
    dims = ["month", "customer_state", "product_category_name_en"]
    order = ["order_id", "customer_id", "month"]
    sums = [F.sum("items").alias("items"), F.sum("revenue").cast("decimal(20,2)").alias("revenue")]
    per_category = (fact.withColumn("month", F.trunc("order_date", "month"))
                    .groupBy(*order, "product_category_name_en")
                    .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue")))
    per_order = per_category.groupBy(*order).agg(*sums)

    def described(df: DataFrame) -> DataFrame:
        return (df.join(customers.select("customer_id", "customer_unique_id",
                                         F.col("state").alias("customer_state")), "customer_id", "left")
                .join(delivery.select("order_id", "is_late"), "order_id", "left")
                .join(reviews.select("order_id", "review_score"), "order_id", "left"))

    def figures(grouped, by: list[str]) -> DataFrame:
        names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in by])
        return grouped.agg(
            names.alias("grouped_by"), F.count(F.lit(1)).alias("orders"),
            F.count_distinct("customer_unique_id").alias("customers"), *sums,
            F.avg("is_late").alias("late_share"), F.avg("review_score").alias("avg_review_score"))

    month, state, category = dims
    with_category = [[month, state, category], [month, category], [state, category], [category]]
    return (figures(described(per_category).groupingSets(with_category, *dims), dims)
            .unionByName(figures(described(per_order).cube(month, state), dims[:2]),
                         allowMissingColumns=True)
            .select("grouped_by", *dims, "orders", "customers", "items", "revenue", "late_share",
                    "avg_review_score"))
