"""Each job with a SQL formulation returns the same rows as DuckDB over the
same raw tables."""

import pytest

from compare import compare
from souk import jobs
from souk.plans import duckdb_sql

NAMES = [
    "parsed_market_orders", "unparseable_time_values", "clean_order_reviews",
    "repeated_review_ids", "patched_category_translation", "zip_centroids",
    "order_items_enriched", "order_payment_summary", "dim_product", "dim_date", "fact_orders",
    "delivered_order_rollup", "ml_delivery_delay_features", "ml_review_features",
    "ml_weekly_demand_features", "top_categories_by_revenue", "monthly_revenue",
    "top_sellers_by_revenue", "delivery_days_by_state", "orders_by_status", "customers_by_state",
    "order_value_by_payment_methods", "best_selling_categories", "category_revenue_in_year",
    "delivery_days_by_category", "review_score_by_lateness", "category_review_scores",
    "seller_scorecard", "late_rate_by_route", "monthly_late_share", "repeat_customers_by_state",
    "payment_type_mix", "seller_history_at_purchase", "delivery_promises", "complaint_words",
    "incomplete_feature_rows", "one_hot_vocabulary", "balanced_class_weights",
    "demand_volume_filter", "dense_weekly_demand", "demand_lag_features", "demand_time_split",
    "classification_metrics", "roc_auc", "confusion_matrix", "forecast_metrics",
    "performance_comparison", "screen_sql", "embedding_top_k", "validate_scoring_requests",
    "load_raw_sources", "source_constraint_violations",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    problems = compare(df, getattr(duckdb_sql, name.upper()), sf001)
    assert not problems, "\n".join(problems)
