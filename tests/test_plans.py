"""Physical plans stay on the fast path: no row-at-a-time Python UDFs, no
Cartesian products or nested-loop joins, and filters reach the Parquet scans."""

import pytest

from souk import jobs

JOBS = [
    "parsed_market_orders", "unparseable_time_values", "clean_order_reviews",
    "repeated_review_ids", "patched_category_translation", "numbered_geolocation",
    "source_constraint_violations", "zip_centroids", "order_items_enriched",
    "order_payment_summary", "dim_product", "dim_date", "fact_orders", "delivered_order_rollup",
    "ml_delivery_delay_features", "ml_review_features", "ml_weekly_demand_features",
    "top_categories_by_revenue", "monthly_revenue", "top_sellers_by_revenue",
    "delivery_days_by_state", "orders_by_status", "customers_by_state",
    "order_value_by_payment_methods", "best_selling_categories", "category_revenue_in_year",
    "delivery_days_by_category", "review_score_by_lateness", "category_review_scores",
    "seller_scorecard", "late_rate_by_route", "monthly_late_share", "repeat_customers_by_state",
    "payment_type_mix", "incomplete_feature_rows", "one_hot_vocabulary", "stratified_split",
    "balanced_class_weights", "demand_volume_filter", "dense_weekly_demand",
    "demand_lag_features", "demand_time_split", "classification_metrics", "roc_auc",
    "confusion_matrix", "forecast_metrics", "numeric_drift", "approx_numeric_drift",
    "categorical_drift", "dataset_drift", "performance_comparison", "validate_scoring_requests",
    "aligned_request_features", "build_schema_catalog", "catalog_top_k", "retrieval_context",
    "delivery_promises", "complaint_words", "active_customers",
    "screen_sql", "embed_catalog_chunks", "embedding_top_k", "approx_embedding_top_k",
]

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_has_no_slow_operators(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_year_filter_reaches_the_fact_scan(spark, sf0001):
    plan = _plan(jobs.category_revenue_in_year(spark, sf0001))
    assert "PushedFilters: [IsNotNull(order_date), GreaterThanOrEqual(order_date" in plan


def test_report_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.orders_by_status(spark, sf0001))
    assert "ReadSchema: struct<order_id:string,order_status:string>" in plan


def test_checks_move_keys_not_rows(spark, sf0001, tmp_path):
    """Once the keys that break a rule are stored, no table is shuffled to find its broken rows."""
    from souk.plans.cleaning import clean_sources
    from souk.sources.raw import RawTables
    plans = {}

    def store(name, rows):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        rows.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    clean_sources(RawTables(spark, sf0001), store)
    for name in ("products", "sellers", "customers", "market_orders", "order_items", "order_payments"):
        assert "hashpartitioning" not in plans[name], name


def test_seller_history_reads_the_fact_once_per_kind_of_change(spark):
    from souk.plans.seller_history import seller_history_at_purchase
    fact = spark.range(3).selectExpr(
        "cast(id as string) order_id", "'s' seller_id", "timestamp_ntz'2024-01-01' order_purchase_timestamp",
        "timestamp_ntz'2024-01-02' order_delivered_customer_date", "'delivered' order_status", "cast(1 as decimal(10,2)) price")
    reviews = spark.createDataFrame([], "order_id string, review_creation_date timestamp_ntz, review_score smallint")
    plan = seller_history_at_purchase(fact, reviews)._jdf.queryExecution().optimizedPlan().toString()
    # orders, sales, reviews and the moments asked for, for both sums over days and within them, and the result's own rows
    assert plan.count("Range (") <= 9


def test_orders_move_once_to_meet_their_items_and_customers(spark):
    from souk.plans.features import order_rollup
    items = spark.range(10).selectExpr(
        "string(id) order_id", "string(id) customer_id", "timestamp_ntz'2018-01-01' order_purchase_timestamp",
        "timestamp_ntz'2018-01-02' order_delivered_customer_date", "timestamp_ntz'2018-01-03' order_estimated_delivery_date", "'s' seller_id",
        "decimal(1) price", "decimal(1) freight_value", "decimal(2) order_total_payment_value", "1L payment_methods_count", "1 max_installments",
        "'toys' product_category_name_en")
    customers = spark.range(10).selectExpr("string(id) customer_id", "'SP' state")
    joined = order_rollup(items).join(customers.hint("merge"), "customer_id", "left")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2  # one for each side of the join
    assert joined.count() == 10
