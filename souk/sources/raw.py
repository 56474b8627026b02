"""Declared schemas and readers for the nine shop exports and side tables.

Every export is read with an explicit schema, never an inferred one, so a
changed file fails loudly instead of silently retyping a column. Columns keep
the names of the source files, header typos included; the loader repairs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
I = T.IntegerType()
L = T.LongType()
D = T.DoubleType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S), ("seller_state", S)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "market_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S), ("order_purchase_timestamp", S),
        ("order_approved_at", S), ("order_delivered_carrier_date", S),
        ("order_delivered_customer_date", S), ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S), ("source_line", L)),
    "scoring_requests": _schema(
        ("request_id", S), ("model_name", S), ("sent_at", TS), ("received_at", TS), ("body", S)),
    "sql_requests": _schema(
        ("query_id", L), ("asked_at", TS), ("question", S), ("sql_text", S)),
    "column_docs": _schema(("model_name", S), ("column_name", S), ("description", S)),
    "embeddings": _schema(
        ("vec_id", L), ("embedding", T.ArrayType(T.FloatType())), ("label", I)),
}

# The nine shop exports, parents before children.
SHOP_TABLES = (
    "category_translation", "products", "sellers", "customers", "geolocation",
    "market_orders", "order_items", "order_payments", "order_reviews",
)

# A partner shop delivers these tables in one file, whose rows name their table.
PARTNER_TABLES = tuple(t for t in SHOP_TABLES if t not in ("category_translation", "geolocation"))
RAW_SCHEMAS["partner_exports"] = T.StructType(
    [T.StructField("source_table", S),
     *{f.name: f for t in PARTNER_TABLES for f in RAW_SCHEMAS[t].fields}.values()])


def dataset_tag(data_dir: str) -> str:
    """A folder-safe name for one input folder, so outputs of different
    inputs never mix."""
    import os
    import re
    return re.sub(r"[^A-Za-z0-9.]+", "_", data_dir.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", data_dir) else os.path.abspath(data_dir)).strip("_")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one export with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read any table of a data folder, declared or not."""
    if name in RAW_SCHEMAS:
        return read_raw(spark, data_dir, name)
    return spark.read.parquet(table_path(data_dir, name))


class RawTables:
    """Lazy, memoised access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    @property
    def inputs(self) -> list[str]:
        """Paths of the files that hold the shop exports."""
        return [table_path(self.data_dir, name) for name in SHOP_TABLES]

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = self._read(name)
        return self._frames[name]
