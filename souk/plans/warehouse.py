"""The star schema: staging views, intermediate models, dimensions and fact.

`Warehouse` builds every model lazily from cleaned sources; nothing executes
until a caller acts on a frame, so a report touching two models only plans
those two. Models that several others use (the fact above all) are written once
by `souk.plans.loading.build_warehouse` in production runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.plans.cleaning import CleanSources, clean_sources, load_sources
from souk.plans.store import TableStore
from souk.session import has_shared_root, shared_path
from souk.sources.raw import RawTables, dataset_tag


INPUT_BYTES_PER_PART = 256 << 20  # of all sources, for each part of the stored fact


def staging_models(v: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Source-shaped views with the warehouse's column names; same rows."""
    return {
        "stg_customers": v["customers"].select(
            "customer_id", "customer_unique_id",
            F.col("customer_zip_code_prefix").alias("zip_code_prefix"),
            F.col("customer_city").alias("city"), F.col("customer_state").alias("state")),
        "stg_sellers": v["sellers"].select(
            "seller_id", F.col("seller_zip_code_prefix").alias("zip_code_prefix"),
            F.col("seller_city").alias("city"), F.col("seller_state").alias("state")),
        "stg_geolocation": v["geolocation"].select(
            F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
            F.col("geolocation_lat").alias("lat"), F.col("geolocation_lng").alias("lng"),
            F.col("geolocation_city").alias("city"), F.col("geolocation_state").alias("state")),
        "stg_products": v["products"].select(
            "product_id", "product_category_name", "product_name_length",
            "product_description_length", "product_photos_qty", "product_weight_g",
            "product_length_cm", "product_height_cm", "product_width_cm"),
        "stg_product_category_translation": v["category_translation"].select(
            "product_category_name",
            F.col("product_category_name_english").alias("product_category_name_en")),
        "stg_orders": v["market_orders"],
        "stg_order_items": v["order_items"],
        "stg_order_payments": v["order_payments"],
        "stg_order_reviews": v["order_reviews"],
    }


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Per zip prefix: mean lat/lng (decimal(14,11)) and modal city and state.

    Modes are exact-text and break ties to the smallest value; both the means
    and the modes combine map-side, so a zip with a huge share of the points
    does not overload one task.
    """
    return (geolocation.groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"))
            .agg(F.avg("geolocation_lat").cast("decimal(14,11)").alias("lat"),
                 F.avg("geolocation_lng").cast("decimal(14,11)").alias("lng"),
                 F.mode("geolocation_city", deterministic=True).alias("city"),
                 F.mode("geolocation_state", deterministic=True).alias("state")))


def order_payment_summary(payments: DataFrame) -> DataFrame:
    """Per order: total paid, distinct payment types, largest installment count."""
    # a per-order set of payment types is tiny, and collecting it combines
    # map-side in one shuffle where a distinct count would need two
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").cast("decimal(20,2)").alias("total_payment_value"),
        F.size(F.collect_set("payment_type")).cast("bigint").alias("payment_methods_count"),
        F.max("payment_installments").alias("max_installments"))


def order_items_enriched(items: DataFrame, products: DataFrame, translation: DataFrame,
                         sellers: DataFrame) -> DataFrame:
    """Items with their product's English category and their seller's state.

    Left joins keep every item. The translation is joined to the products
    before they meet the items; adaptive execution broadcasts it when its
    measured size allows and falls back to a shuffle join otherwise.
    """
    product_en = (products.select("product_id", "product_category_name")
                  .join(translation.select(
                      "product_category_name",
                      F.col("product_category_name_english").alias("product_category_name_en")),
                      "product_category_name", "left")
                  .select("product_id", "product_category_name_en"))
    return (items.join(product_en, "product_id", "left")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                    "price", "freight_value", "product_category_name_en", "seller_state"))


def dim_date(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last purchase day, with calendar fields."""
    bounds = orders.agg(F.min(F.to_date("order_purchase_timestamp")).alias("lo"),
                        F.max(F.to_date("order_purchase_timestamp")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("date_day"))
    dow = F.dayofweek("date_day") - 1
    return days.select(
        "date_day",
        F.year("date_day").alias("year"),
        F.month("date_day").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.dayofmonth("date_day").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.quarter("date_day").alias("quarter"),
        dow.isin(0, 6).alias("is_weekend"))


def fact_orders(items_enriched: DataFrame, orders: DataFrame,
                payment_summary: DataFrame) -> DataFrame:
    """One row per order item with order attributes and the order's payments.

    The payment columns describe the whole order and repeat on each of its
    items: never sum them over the fact. Items of an unknown order are left
    out; orders without items have no row.
    """
    o = orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                      "order_delivered_customer_date", "order_estimated_delivery_date")
    return (items_enriched.join(o, "order_id", "inner")
            .join(payment_summary, "order_id", "left")
            .select(
                "order_id", "order_item_id", "customer_id", "product_id", "seller_id",
                F.to_date("order_purchase_timestamp").alias("order_date"),
                "order_status", "order_purchase_timestamp", "order_delivered_customer_date",
                "order_estimated_delivery_date",
                F.col("total_payment_value").alias("order_total_payment_value"),
                "payment_methods_count", "max_installments", "price", "freight_value",
                (F.col("price") + F.col("freight_value")).alias("item_total"),
                "product_category_name_en", "seller_state"))


def date_clustered(fact: DataFrame, parts: int | None = None) -> DataFrame:
    """The fact laid out by purchase date for storage, in `parts` ranges (default: as Spark sizes them).

    Range partitioning on (order_date, order_id) gives every file a narrow
    date range, so date filters skip whole files; the order id lets the range
    sampler split a date that holds a large share of all items.
    """
    keys = ["order_date", "order_id"]
    ranged = fact.repartitionByRange(parts, *keys) if parts else fact.repartitionByRange(*keys)
    return ranged.sortWithinPartitions(*keys)


class StoredSources(CleanSources):
    """Checked source tables read from a TableStore.

    When the store lacks them, all nine are checked and stored parents first,
    each child checked against its stored parent. Every table is written once,
    with the rules that its rows break.
    """

    def __init__(self, store: TableStore, raw: RawTables):
        super().__init__()
        self.store, self.raw = store, raw

    def checked(self, name: str) -> DataFrame:
        if name not in self.tables:
            if (stored := self.store.read(f"checked/{name}")) is not None:
                self.tables[name] = stored
            else:
                self.tables = clean_sources(self.raw, lambda table, rows: self.store.get(
                    f"checked/{table}", lambda: rows)).tables
        return self.tables[name]


class Warehouse:
    """Warehouse models over the cleaned sources of one folder.

    Without a store every model is a lazy plan over the raw tables. With a
    store (`from_dir`), the cleaned sources, the fact and the zip centroids are
    stored once per input fingerprint and every model reads them from there.
    """

    def __init__(self, sources, store: TableStore | None = None):
        self.sources = sources
        self.store = store

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, stored: bool = True) -> "Warehouse":
        if not stored or not has_shared_root(spark):
            # without a shared folder nothing can be stored: plan from raw tables
            return cls(load_sources(spark, data_dir))
        return cls.over(RawTables(spark, data_dir), shared_path(spark, "store", dataset_tag(data_dir)))

    @classmethod
    def over(cls, raw: RawTables, root: str) -> "Warehouse":
        """The warehouse of any set of exports, stored under `root`."""
        store = TableStore.for_inputs(raw.spark, root, raw.inputs)
        return cls(StoredSources(store, raw), store)

    def stored(self, name: str, build) -> DataFrame:
        return self.store.get(name, build) if self.store is not None else build()

    @cached_property
    def staging(self) -> dict[str, DataFrame]:
        return staging_models(self.sources.valid)

    @cached_property
    def zip_centroids(self) -> DataFrame:
        return self.stored("zip_centroids", lambda: zip_centroids(self.sources["geolocation"]))

    @cached_property
    def order_payment_summary(self) -> DataFrame:
        return order_payment_summary(self.sources["order_payments"])

    @cached_property
    def order_items_enriched(self) -> DataFrame:
        s = self.sources
        return order_items_enriched(s["order_items"], s["products"], s["category_translation"],
                                    s["sellers"])

    @cached_property
    def dim_customer(self) -> DataFrame:
        return self.staging["stg_customers"]

    @cached_property
    def dim_seller(self) -> DataFrame:
        return self.staging["stg_sellers"]

    @cached_property
    def dim_product(self) -> DataFrame:
        p = self.staging["stg_products"]
        t = self.staging["stg_product_category_translation"]
        return (p.join(t, "product_category_name", "left")
                .select("product_id", "product_category_name", "product_category_name_en",
                        "product_weight_g", "product_length_cm", "product_height_cm",
                        "product_width_cm", "product_photos_qty"))

    @cached_property
    def dim_geography(self) -> DataFrame:
        return self.zip_centroids

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.sources["market_orders"])

    @cached_property
    def fact_orders(self) -> DataFrame:
        def build() -> DataFrame:
            return fact_orders(self.order_items_enriched, self.sources["market_orders"], self.order_payment_summary)

        if self.store is None:
            return build()
        parts = max(self.store.spark.sparkContext.defaultParallelism, self.store.input_bytes // INPUT_BYTES_PER_PART)
        return self.store.get("fact_orders", lambda: date_clustered(build(), parts))

    def marts(self) -> dict[str, DataFrame]:
        """The five dimensions and the fact, by name."""
        return {"dim_customer": self.dim_customer, "dim_seller": self.dim_seller,
                "dim_product": self.dim_product, "dim_geography": self.dim_geography,
                "dim_date": self.dim_date, "fact_orders": self.fact_orders}
