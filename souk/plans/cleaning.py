"""From raw shop exports to typed, checked source tables.

The steps, in order: declared schemas (see souk.sources.raw), the header typo
rename, time text parsing with unparseable values reported, money and
coordinates to decimals, keep-last de-duplication of reviews, completion of the
category translation, dense geolocation ids, and finally the declared
constraints. A row that breaks a constraint is quarantined with the names of
the rules it breaks instead of failing the whole load.

Everything here is lazy; `souk.plans.loading` writes the results.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.functions import is_unparseable_time, parse_time, to_decimal
from souk.operators.quality import all_not_null
from souk.operators.rows import keep_last, with_dense_id
from souk.sources.raw import PARTNER_TABLES, SHOP_TABLES, RawTables, read_table, table_path

# Raw products headers carry the typo 'lenght'; the source table spells it right.
HEADER_FIXES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

# Time text columns per export.
TIME_COLUMNS = {
    "market_orders": ["order_purchase_timestamp", "order_approved_at",
                      "order_delivered_carrier_date", "order_delivered_customer_date",
                      "order_estimated_delivery_date"],
    "order_items": ["shipping_limit_date"],
    "order_reviews": ["review_creation_date", "review_answer_timestamp"],
}

ORDER_STATUSES = ["delivered", "shipped", "canceled", "unavailable", "invoiced",
                  "processing", "created", "approved"]


@dataclass(frozen=True)
class TableRules:
    """Declared constraints of one source table."""

    not_null: tuple[str, ...]
    max_length: dict[str, int] = field(default_factory=dict)
    key: tuple[str, ...] = ()
    parents: dict[str, tuple[str, str]] = field(default_factory=dict)
    score_range: bool = False


# Maximum lengths: ids 32, zip prefixes 5, states 2, cities and categories 100,
# status and payment type 20, review title 255.
SOURCE_RULES: dict[str, TableRules] = {
    "category_translation": TableRules(
        not_null=("product_category_name", "product_category_name_english"),
        max_length={"product_category_name": 100, "product_category_name_english": 100},
        key=("product_category_name",)),
    "products": TableRules(
        not_null=("product_id",),
        max_length={"product_id": 32, "product_category_name": 100},
        key=("product_id",),
        parents={"product_category_name": ("category_translation", "product_category_name")}),
    "sellers": TableRules(
        not_null=("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        max_length={"seller_id": 32, "seller_zip_code_prefix": 5, "seller_city": 100,
                    "seller_state": 2},
        key=("seller_id",)),
    "customers": TableRules(
        not_null=("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                  "customer_city", "customer_state"),
        max_length={"customer_id": 32, "customer_unique_id": 32, "customer_zip_code_prefix": 5,
                    "customer_city": 100, "customer_state": 2},
        key=("customer_id",)),
    "geolocation": TableRules(
        not_null=("geolocation_id", "geolocation_zip_code_prefix", "geolocation_lat",
                  "geolocation_lng", "geolocation_city", "geolocation_state"),
        max_length={"geolocation_zip_code_prefix": 5, "geolocation_city": 100,
                    "geolocation_state": 2}),
    "market_orders": TableRules(
        not_null=("order_id", "customer_id", "order_status", "order_purchase_timestamp",
                  "order_estimated_delivery_date"),
        max_length={"order_id": 32, "customer_id": 32, "order_status": 20},
        key=("order_id",),
        parents={"customer_id": ("customers", "customer_id")}),
    "order_items": TableRules(
        not_null=("order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                  "price", "freight_value"),
        max_length={"order_id": 32, "product_id": 32, "seller_id": 32},
        key=("order_id", "order_item_id"),
        parents={"order_id": ("market_orders", "order_id"),
                 "product_id": ("products", "product_id"),
                 "seller_id": ("sellers", "seller_id")}),
    "order_payments": TableRules(
        not_null=("order_id", "payment_sequential", "payment_type", "payment_installments",
                  "payment_value"),
        max_length={"order_id": 32, "payment_type": 20},
        key=("order_id", "payment_sequential"),
        parents={"order_id": ("market_orders", "order_id")}),
    "order_reviews": TableRules(
        not_null=("review_id", "order_id", "review_score", "review_creation_date"),
        max_length={"review_id": 32, "order_id": 32, "review_comment_title": 255},
        key=("review_id",),
        parents={"order_id": ("market_orders", "order_id")},
        score_range=True),
}


class JoinedTables(RawTables):
    """The shop's exports, each followed by the partner shop's rows for the same table.

    Partner rows that lack a part of their primary key are left out.
    """

    @property
    def inputs(self) -> list[str]:
        return [*super().inputs, table_path(self.data_dir, "partner_exports")]

    def _read(self, name: str) -> DataFrame:
        own = super()._read(name)
        if name not in PARTNER_TABLES:
            return own
        partner = read_table(self.spark, self.data_dir, "partner_exports")
        rows = partner.where((F.col("source_table") == name) & all_not_null(SOURCE_RULES[name].key))
        return own.unionByName(rows.select(*own.columns))


# ---------------------------------------------------------------------------
# Typing steps, one per export


def typed_columns(name: str) -> dict[str, Column]:
    """Typed form of each column that the export `name` holds as text or as a wider number."""
    numbers = {
        "geolocation": {c: to_decimal(c, 10, 7) for c in ("geolocation_lat", "geolocation_lng")},
        "order_items": {"order_item_id": F.col("order_item_id").try_cast("smallint"),
                        "price": to_decimal("price", 10, 2),
                        "freight_value": to_decimal("freight_value", 10, 2)},
        "order_payments": {"payment_sequential": F.col("payment_sequential").try_cast("smallint"),
                           "payment_installments": F.col("payment_installments").try_cast("smallint"),
                           "payment_value": to_decimal("payment_value", 10, 2)},
        "order_reviews": {"review_score": F.col("review_score").try_cast("smallint")},
    }
    return {**{c: parse_time(c) for c in TIME_COLUMNS.get(name, ())}, **numbers.get(name, {})}


def keep_lost_text(raw: DataFrame, name: str) -> DataFrame:
    """Append `_lost`: by column, the text of mandatory values that have no typed form."""
    typed = typed_columns(name)
    lost = [F.when(F.col(c).isNotNull() & typed[c].isNull(),
                   F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("text")))
            for c in SOURCE_RULES[name].not_null if c in typed]
    return raw.withColumn("_lost", F.map_from_entries(F.array_compact(F.array(*lost)))) if lost else raw


def rename_columns(df: DataFrame, renames: dict[str, str]) -> DataFrame:
    """Rename the columns present in `renames`; others pass through."""
    present = {k: v for k, v in renames.items() if k in df.columns}
    return df.withColumnsRenamed(present) if present else df


def typed_products(raw: DataFrame) -> DataFrame:
    df = rename_columns(raw, HEADER_FIXES)
    return df.select(
        "product_id", "product_category_name",
        F.col("product_name_length").try_cast("smallint").alias("product_name_length"),
        F.col("product_description_length").cast("int").alias("product_description_length"),
        F.col("product_photos_qty").try_cast("smallint").alias("product_photos_qty"),
        *[F.col(c).cast("int").alias(c) for c in
          ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")])


def typed_geolocation(raw: DataFrame) -> DataFrame:
    """Coordinates to decimal(10,7) and a dense `geolocation_id` from 1."""
    return with_dense_id(raw.withColumns(typed_columns("geolocation")), "geolocation_id", start=1)


def typed_orders(raw: DataFrame) -> DataFrame:
    return raw.withColumns(typed_columns("market_orders"))


def typed_items(raw: DataFrame) -> DataFrame:
    return raw.withColumns(typed_columns("order_items"))


def typed_payments(raw: DataFrame) -> DataFrame:
    return raw.withColumns(typed_columns("order_payments"))


def clean_order_reviews(raw: DataFrame) -> DataFrame:
    """One row per review_id: the last in file order (largest source_line), typed."""
    last = keep_last(raw, ["review_id"], "source_line").drop("source_line")
    return last.withColumns(typed_columns("order_reviews"))


def review_dedup_report(raw: DataFrame) -> DataFrame:
    """One row: raw review rows, rows kept (one per review id), rows dropped."""
    read = raw.agg(F.count(F.lit(1))).scalar()
    kept = raw.agg(F.count_distinct("review_id")).scalar()
    return raw.sparkSession.range(1).select(
        read.alias("rows_read"), kept.alias("rows_kept"), (read - kept).alias("rows_dropped"))


def repeated_review_ids(raw: DataFrame) -> DataFrame:
    """Review ids found on several raw rows, and which row keep-last keeps."""
    kept = F.max_by(F.struct("source_line", "review_score"), F.col("source_line"))
    return (raw.groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("order_id").alias("distinct_orders"),
                 F.count_distinct("review_score").alias("distinct_scores"),
                 kept.alias("_kept"))
            .where(F.col("copies") > 1)
            .select("review_id", "copies", "distinct_orders", "distinct_scores",
                    F.col("_kept.source_line").alias("kept_source_line"),
                    F.col("_kept.review_score").cast("int").alias("kept_score")))


def patched_category_translation(translation: DataFrame, products: DataFrame) -> DataFrame:
    """The translation plus every used category it lacks, translated as itself.

    Returns the translation columns and `added`. Matching is exact; NULL
    categories add nothing.
    """
    missing = (products.select("product_category_name")
               .where(F.col("product_category_name").isNotNull())
               .distinct()
               .join(translation.select("product_category_name"), "product_category_name",
                     "left_anti"))
    return (translation.withColumn("added", F.lit(False))
            .unionByName(missing.select(
                "product_category_name",
                F.col("product_category_name").alias("product_category_name_english"),
                F.lit(True).alias("added"))))


def unparseable_time_values(raw: RawTables) -> DataFrame:
    """Raw time text that does not parse, per table, column and value."""
    parts = []
    for table, cols in TIME_COLUMNS.items():
        df = raw[table]
        melted = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols
        ])).alias("_v")).select("_v.*")
        parts.append(melted.where(is_unparseable_time("raw_value"))
                     .withColumn("source_table", F.lit(table)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return (union.groupBy("source_table", "column_name", "raw_value")
            .agg(F.count(F.lit(1)).alias("rows")))


# ---------------------------------------------------------------------------
# Prepared sources and constraint flags


def prepare_sources(raw: RawTables) -> dict[str, DataFrame]:
    """Typed, de-duplicated and patched sources, before any quarantine."""
    products = typed_products(raw["products"])
    patched = patched_category_translation(raw["category_translation"], products)
    return {
        "category_translation": patched.drop("added"),
        "products": products,
        "sellers": raw["sellers"],
        "customers": raw["customers"],
        **{name: typed(keep_lost_text(raw[name], name)) for name, typed in (
            ("geolocation", typed_geolocation), ("market_orders", typed_orders), ("order_items", typed_items),
            ("order_payments", typed_payments), ("order_reviews", clean_order_reviews))},
    }


def row_key(name: str) -> Column:
    """The primary key as text, two-part keys joined by '/'; for geolocation, which has none, the zip prefix."""
    keys = SOURCE_RULES[name].key or ("geolocation_zip_code_prefix",)
    return F.concat_ws("/", *[F.col(c).cast("string") for c in keys])


def broken_keys(name: str, df: DataFrame, references: DataFrame, parents: CleanSources | dict[str, DataFrame]) -> DataFrame | None:
    """(rule, key) of each repeated primary key and each reference without a parent; None for a table without such rules.

    Only key columns are read and moved. `references` holds at least the references of `df`.
    """
    rules = SOURCE_RULES[name]

    def broken(rows: DataFrame, rule: str, keys: tuple[str, ...]) -> DataFrame:
        return rows.select(F.lit(rule).alias("rule"), _text_key(keys).alias("key"))

    parts = []
    if rules.key:
        parts.append(broken(df.where(all_not_null(list(rules.key))).groupBy(*rules.key)
                            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1), "duplicate_key", rules.key))
    for col, (parent, pfield) in rules.parents.items():
        used = references.select(F.col(col).alias(pfield)).where(F.col(pfield).isNotNull()).distinct()
        parts.append(broken(used.join(parents[parent].select(pfield), pfield, "left_anti"), f"missing_parent:{col}", (pfield,)))
    return reduce(DataFrame.unionByName, parts) if parts else None


def _text_key(keys: tuple[str, ...]) -> Column:
    return F.array(*[F.col(c).cast("string") for c in keys])


def flag_rules(name: str, df: DataFrame, broken: DataFrame | None) -> DataFrame:
    """Add `broken_rules`, the sorted names of the constraints each row breaks,
    and `broken_values`, the offending text of each, as it was read.

    `broken` are the table's `broken_keys`. They are few as a rule: once they are
    stored, Spark sees their size and the rows need not be shuffled to meet them.
    """
    rules = SOURCE_RULES[name]

    def flag(broken: Column, rule: str, value: Column) -> Column:
        return F.when(broken, F.struct(F.lit(rule).alias("rule"), value.cast("string").alias("value")))

    lost = F.col("_lost") if "_lost" in df.columns else F.lit(None).cast("map<string,string>")
    flags = [flag(F.col(c).isNull(), f"not_null:{c}", lost[c]) for c in rules.not_null]
    flags += [flag(F.length(c) > n, f"max_length:{c}", F.col(c)) for c, n in rules.max_length.items()]
    if rules.score_range:
        flags.append(flag(~F.col("review_score").between(1, 5), "score_range", F.col("review_score")))
    flagged = df
    by_key = [("duplicate_key", rules.key, row_key(name))] if rules.key else []
    by_key += [(f"missing_parent:{col}", (col,), F.col(col)) for col in rules.parents]
    for number, (rule, keys, value) in enumerate(by_key):
        mark = f"_broken_{number}"
        found = broken.where(F.col("rule") == rule).select(F.col("key").alias(mark))
        flagged = flagged.join(found, _text_key(keys) == F.col(mark), "left")
        flags.append(flag(F.col(mark).isNotNull(), rule, value))
    helper = [c for c in flagged.columns if c.startswith("_")]
    return (flagged.withColumn("_broken", F.array_compact(F.array(*flags)))
            .withColumn("broken_rules", F.array_sort(F.transform("_broken", lambda b: b["rule"])))
            .withColumn("broken_values", F.map_from_entries("_broken"))
            .drop("_broken", *helper))


class CleanSources:
    """The nine checked tables: each is the rows that break no rule, beside a quarantine of the others."""

    def __init__(self) -> None:
        self.tables: dict[str, DataFrame] = {}

    def checked(self, name: str) -> DataFrame:
        """All rows of a table with the rules they break."""
        return self.tables[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.checked(name).where(F.size("broken_rules") == 0).drop("broken_rules", "broken_values")

    @property
    def valid(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in SHOP_TABLES}

    @property
    def quarantine(self) -> dict[str, DataFrame]:
        return {name: self.checked(name).where(F.size("broken_rules") > 0) for name in SHOP_TABLES}


def clean_sources(raw: RawTables,
                  materialize: Callable[[str, DataFrame], DataFrame] | None = None) -> CleanSources:
    """Check all rows; parents count only if they are valid themselves, so the
    valid tables keep every foreign key.

    `materialize(name, checked)`, when given, stores each table as soon as it is
    checked, and the keys that break a rule before that, and returns the stored rows; children are then checked against the
    stored parent instead of re-running its checks, which keeps every table's
    plan one level deep. Tables go parents first.
    """
    prepared, sources = prepare_sources(raw), CleanSources()
    for name in SHOP_TABLES:
        broken = broken_keys(name, prepared[name], raw[name], sources)
        if broken is not None and materialize is not None:
            broken = materialize(f"{name}_broken_keys", broken)
        checked = flag_rules(name, prepared[name], broken)
        sources.tables[name] = checked if materialize is None else materialize(name, checked)
    return sources


def quarantine_report(sources: CleanSources) -> DataFrame:
    """One row per quarantined row and rule it breaks, with the row's key and the offending text."""
    parts = [rows.select(F.lit(name).alias("source_table"), row_key(name).alias("row_key"),
                         F.explode("broken_values").alias("rule", "value"))
             for name, rows in sources.quarantine.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union


def load_sources(spark: SparkSession, data_dir: str) -> CleanSources:
    return clean_sources(RawTables(spark, data_dir))


def source_constraint_violations(raw: RawTables) -> DataFrame:
    """Rows breaking each declared constraint, before quarantine; parents as read."""
    prepared = prepare_sources(raw)
    parts = []
    for name in SHOP_TABLES:
        flagged = flag_rules(name, prepared[name], broken_keys(name, prepared[name], raw[name], prepared))
        parts.append(flagged.select(F.lit(name).alias("source_table"),
                                    F.explode("broken_rules").alias("rule")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("source_table", "rule").agg(F.count(F.lit(1)).alias("failing_rows"))
