"""Runnable jobs: each takes a Spark session and the folder of input tables
and returns a DataFrame. They compose the plans in `souk.plans`; nothing here
computes on its own.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.operators.drift import DRIFT_CUTOFF
from souk.plans import analytics, cleaning
from souk.plans.features import Features
from souk.plans.warehouse import Warehouse
from souk.session import shared_path, snapshot
from souk.sources.raw import RawTables, dataset_tag, read_table


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


def _ft(spark: SparkSession, data_dir: str) -> Features:
    return Features(_wh(spark, data_dir))


# --- cleaning --------------------------------------------------------------

def parsed_market_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with parsed times; time text that does not parse is written to
    `reports/unparseable_order_times` with its counts."""
    raw = RawTables(spark, data_dir)
    (cleaning.unparseable_time_values(raw).where(F.col("source_table") == "market_orders")
     .write.mode("overwrite").parquet(output_dir(spark, data_dir, "reports", "unparseable_order_times")))
    return cleaning.typed_orders(raw["market_orders"])


def unparseable_time_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.unparseable_time_values(RawTables(spark, data_dir))


def clean_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One review per review id; the count of dropped repeated rows is written
    to `reports/review_dedup` beside the other outputs."""
    raw = RawTables(spark, data_dir)["order_reviews"]
    cleaning.review_dedup_report(raw).write.mode("overwrite").parquet(
        output_dir(spark, data_dir, "reports", "review_dedup"))
    return cleaning.clean_order_reviews(raw)


def repeated_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.repeated_review_ids(RawTables(spark, data_dir)["order_reviews"])


def patched_category_translation(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return cleaning.patched_category_translation(raw["category_translation"], raw["products"])


def numbered_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.typed_geolocation(RawTables(spark, data_dir)["geolocation"])


def source_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.source_constraint_violations(RawTables(spark, data_dir))


# --- warehouse -------------------------------------------------------------

def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).zip_centroids


def order_items_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).order_items_enriched


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).order_payment_summary


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_product


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).dim_date


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _wh(spark, data_dir).fact_orders


# --- feature tables --------------------------------------------------------

def delivered_order_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ft(spark, data_dir).delivered_order_rollup


def ml_delivery_delay_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ft(spark, data_dir).ml_delivery_delay_features


def ml_review_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ft(spark, data_dir).ml_review_features


def ml_weekly_demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ft(spark, data_dir).ml_weekly_demand_features


# --- business reports ------------------------------------------------------

def top_categories_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_categories_by_revenue(_wh(spark, data_dir).fact_orders)


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.monthly_revenue(wh.fact_orders, wh.dim_date)


def top_sellers_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.top_sellers_by_revenue(wh.fact_orders, wh.dim_seller)


def delivery_days_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    wh = _wh(spark, data_dir)
    return analytics.delivery_days_by_state(wh.fact_orders, wh.dim_customer)


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.orders_by_status(_wh(spark, data_dir).fact_orders)


def customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customers_by_state(_wh(spark, data_dir).dim_customer)


def order_value_by_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.order_value_by_payment_methods(_wh(spark, data_dir).fact_orders)


def best_selling_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.best_selling_categories(_wh(spark, data_dir).fact_orders)


def category_revenue_in_year(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    return analytics.category_revenue_in_year(_wh(spark, data_dir).fact_orders, year)


def delivery_days_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delivery_days_by_category(_wh(spark, data_dir).fact_orders)


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.review_score_by_lateness(_ft(spark, data_dir).ml_review_features)


def category_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.category_review_scores(_ft(spark, data_dir).ml_review_features)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = _ft(spark, data_dir)
    return analytics.seller_scorecard(ft.wh.fact_orders, ft.wh.sources["sellers"],
                                      ft.ml_delivery_delay_features, ft.ml_review_features)


def executive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly, regional and category key figures with all subtotals."""
    ft = _ft(spark, data_dir)
    return analytics.executive_metrics(ft.wh.fact_orders, ft.wh.dim_customer,
                                       ft.ml_delivery_delay_features, ft.ml_review_features)


def seller_history_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each seller when an order came in."""
    from souk.plans import seller_history
    warehouse = _wh(spark, data_dir)
    return seller_history.seller_history_at_purchase(warehouse.fact_orders, warehouse.sources["order_reviews"])


def late_rate_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_rate_by_route(_ft(spark, data_dir).ml_delivery_delay_features)


def monthly_late_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_late_share(_ft(spark, data_dir).delivery_with_times())


def repeat_customers_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    src = _wh(spark, data_dir).sources
    return analytics.repeat_customers_by_state(src["customers"], src["market_orders"])


# --- shared outputs ------------------------------------------------------------


def output_dir(spark: SparkSession, data_dir: str, *parts: str) -> str:
    return shared_path(spark, "data", dataset_tag(data_dir), *parts)


def registry_for(spark: SparkSession, data_dir: str):
    from souk.plans.modeling import Registry
    return Registry(spark, output_dir(spark, data_dir, "registry"))


# --- loads -------------------------------------------------------------------------

def _joined(spark: SparkSession, data_dir: str) -> Warehouse:
    """The warehouse over the shop's exports together with the partner shop's."""
    return Warehouse.over(cleaning.JoinedTables(spark, data_dir),
                          shared_path(spark, "store", f"{dataset_tag(data_dir)}-joined"))


def load_raw_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import loading
    return loading.load_raw_sources(RawTables(spark, data_dir), shared_path(spark, "store", dataset_tag(data_dir)))


def load_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the nine exports from `<name>.csv` files; also reports what the written tables hold."""
    from souk.plans import loading
    from souk.sources.csv import CsvTables
    return loading.load_raw_sources(CsvTables(spark, data_dir), shared_path(spark, "store", dataset_tag(data_dir)),
                                    contents=True)


def quarantine_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row that the load of both shops sets aside, with the rules it breaks and the offending text."""
    return cleaning.quarantine_report(_joined(spark, data_dir).sources)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import loading
    return loading.build_warehouse(_wh(spark, data_dir), output_dir(spark, data_dir, "marts"))


def data_test_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse of both shops and return the rows that fail its data tests."""
    from souk.plans import loading
    return loading.failing_rows(loading.write_marts(_joined(spark, data_dir),
                                                    output_dir(spark, data_dir, "joined_marts")))


# --- model preparation ---------------------------------------------------------------

def _demand(spark: SparkSession, data_dir: str):
    from souk.plans import demand
    weekly = _ft(spark, data_dir).ml_weekly_demand_features
    return demand, weekly


def incomplete_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    ft = _ft(spark, data_dir)
    return modeling.incomplete_rows_report(ft.ml_delivery_delay_features, modeling.DELIVERY_DELAY) \
        .unionByName(modeling.incomplete_rows_report(ft.ml_review_features,
                                                     modeling.REVIEW_NEGATIVE))


def one_hot_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    frames = modeling.training_frames(_ft(spark, data_dir))
    parts = [modeling.model_vocabulary(frames[name], spec)
             for name, spec in modeling.MODELS.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators.split import stratified_split as split
    from souk.plans import modeling
    rows = modeling.complete_rows(_ft(spark, data_dir).ml_delivery_delay_features,
                                  modeling.DELIVERY_DELAY)
    return split(rows, "is_late", "order_id", modeling.TEST_FRACTION, modeling.SPLIT_SEED) \
        .select("order_id", "is_late", "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators.split import balanced_class_weights as weights
    train = stratified_split(spark, data_dir).where(F.col("split") == "train")
    return weights(train, "is_late")


def demand_volume_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, weekly = _demand(spark, data_dir)
    return demand.demand_volume_filter(weekly)


def dense_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, weekly = _demand(spark, data_dir)
    return demand.dense_weekly_demand(weekly)


def demand_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, weekly = _demand(spark, data_dir)
    return demand.demand_lag_features(demand.dense_weekly_demand(weekly))


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    demand, weekly = _demand(spark, data_dir)
    lagged = demand.demand_lag_features(demand.dense_weekly_demand(weekly))
    return demand.demand_time_split(lagged).select("week_start", "product_category_name_en",
                                                   "split")


# --- metrics on stand-in predictors ----------------------------------------------------

def _state_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans.monitoring import state_mismatch_predictions
    return state_mismatch_predictions(_ft(spark, data_dir).ml_delivery_delay_features)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators import metrics
    return metrics.classification_metrics(_state_mismatch(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators import metrics
    return metrics.confusion_matrix(_state_mismatch(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators import metrics
    df = _ft(spark, data_dir).ml_delivery_delay_features.where(
        F.col("is_late").isNotNull() & F.col("seller_customer_distance_km").isNotNull())
    return metrics.roc_auc(df, "is_late", "seller_customer_distance_km")


def forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of a naive trend forecast, max(0, 2 * lag_1 - lag_2), on the test weeks."""
    from souk.operators import metrics
    demand, weekly = _demand(spark, data_dir)
    split = demand.demand_time_split(demand.demand_lag_features(demand.dense_weekly_demand(weekly)))
    test = split.where(F.col("split") == "test").select(
        F.col("items_sold").alias("actual"),
        F.greatest(F.lit(0.0), 2 * F.col("lag_1") - F.col("lag_2")).alias("forecast"))
    return metrics.forecast_metrics(test)


# --- drift -------------------------------------------------------------------------------

def _periods(spark: SparkSession, data_dir: str, cutoff: dt.date):
    from souk.plans import monitoring
    rows = _ft(spark, data_dir).delivery_with_times()
    return monitoring, *monitoring.periods(rows, cutoff)


def numeric_drift(spark: SparkSession, data_dir: str, cutoff: dt.date = DRIFT_CUTOFF) -> DataFrame:
    monitoring, base, cur = _periods(spark, data_dir, cutoff)
    return monitoring.numeric_drift(base, cur)


def approx_numeric_drift(spark: SparkSession, data_dir: str, cutoff: dt.date = DRIFT_CUTOFF) -> DataFrame:
    from souk.operators.sketches import approx_numeric_drift as approx
    monitoring, base, cur = _periods(spark, data_dir, cutoff)
    num, _ = monitoring.split_columns(base, cur)
    return approx(base, cur, num)


def categorical_drift(spark: SparkSession, data_dir: str, cutoff: dt.date = DRIFT_CUTOFF) -> DataFrame:
    monitoring, base, cur = _periods(spark, data_dir, cutoff)
    return monitoring.categorical_drift(base, cur)


def dataset_drift(spark: SparkSession, data_dir: str, cutoff: dt.date = DRIFT_CUTOFF) -> DataFrame:
    monitoring, base, cur = _periods(spark, data_dir, cutoff)
    return monitoring.dataset_drift(base, cur)


def performance_comparison(spark: SparkSession, data_dir: str, cutoff: dt.date = DRIFT_CUTOFF) -> DataFrame:
    monitoring, base, cur = _periods(spark, data_dir, cutoff)
    return monitoring.performance_comparison(base, cur)


# --- training, registry and scoring ------------------------------------------------------

def train_delivery_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    ft = _ft(spark, data_dir)
    rows = modeling.training_frames(ft)[modeling.DELIVERY_DELAY.name]
    return modeling.train_classifier(spark, rows, modeling.DELIVERY_DELAY,
                                     registry_for(spark, data_dir),
                                     all_rows=ft.ml_delivery_delay_features)


def train_review_negative_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    ft = _ft(spark, data_dir)
    rows = modeling.training_frames(ft)[modeling.REVIEW_NEGATIVE.name]
    return modeling.train_classifier(spark, rows, modeling.REVIEW_NEGATIVE,
                                     registry_for(spark, data_dir),
                                     all_rows=ft.ml_review_features)


def train_demand_forecast_model(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    lagged = modeling.training_frames(_ft(spark, data_dir))[modeling.WEEKLY_DEMAND.name]
    return modeling.train_forecaster(spark, lagged, registry_for(spark, data_dir))


_TRAINERS = {
    "delivery_delay_classifier": train_delivery_delay_model,
    "review_negative_classifier": train_review_negative_model,
    "weekly_demand_forecaster": train_demand_forecast_model,
}


def ensure_champions(spark: SparkSession, data_dir: str, *names: str):
    """The registry of this input folder, training any of the named models (default: all) that has no champion."""
    reg = registry_for(spark, data_dir)
    for name in names or _TRAINERS:
        if reg.champion(name) is None:
            _TRAINERS[name](spark, data_dir).collect()
    return reg


def current_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    return modeling.current_champions(spark, ensure_champions(spark, data_dir))


def feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    return modeling.feature_importances(spark, ensure_champions(spark, data_dir))


def top_category_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling
    reg = ensure_champions(spark, data_dir)
    lagged = modeling.training_frames(_ft(spark, data_dir))[modeling.WEEKLY_DEMAND.name]
    return modeling.top_category_backtest(lagged, reg)


def forecast_coming_weeks(spark: SparkSession, data_dir: str, weeks: int = 8) -> DataFrame:
    """Items each category is expected to sell in the weeks after the data ends."""
    from souk.plans import outlook
    demand, weekly = _demand(spark, data_dir)
    dense = demand.dense_weekly_demand(weekly)
    if dense.isEmpty():  # no category sells enough for a forecast
        return spark.createDataFrame([], "week_start date, product_category_name_en string, model_version int, "
                                         "predicted_items_sold double")
    return outlook.forecast_weeks(dense, ensure_champions(spark, data_dir, "weekly_demand_forecaster"), weeks)


def score_order_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders likely to arrive late, and unreviewed deliveries likely to earn a bad review."""
    from souk.plans import outlook
    reg = ensure_champions(spark, data_dir, "delivery_delay_classifier", "review_negative_classifier")
    return outlook.order_risks(_ft(spark, data_dir), reg)


def monitor_live_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week by week, how far scoring requests are from the rows their model was trained on."""
    from souk.plans import live_drift, modeling, scoring
    valid = snapshot(scoring.validate_requests(_requests(spark, data_dir)).where("valid"))
    return live_drift.live_request_drift(valid, modeling.training_frames(_ft(spark, data_dir)))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scoring_requests")


def validate_scoring_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request with its errors; invalid ones are also written to quarantine."""
    from souk.plans import scoring
    checked = scoring.validate_requests(_requests(spark, data_dir))
    checked.where(~F.col("valid")).write.mode("overwrite").parquet(
        output_dir(spark, data_dir, "quarantine", "invalid_requests"))
    return checked.drop("body")


def aligned_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling, scoring
    checked = scoring.validate_requests(_requests(spark, data_dir))
    # one row per kept level of each model: collected once, split per model here
    kept = (one_hot_vocabulary(spark, data_dir).where(~F.col("dropped"))
            .select("model_name", "column_name", "level", "position").collect())
    parts = []
    for name, spec in modeling.MODELS.items():
        mine = sorted((r for r in kept if r.model_name == name),
                      key=lambda r: (r.column_name, r.position))
        levels = [(r.column_name, r.level) for r in mine]
        parts.append(scoring.aligned_features(checked, spec, levels))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import scoring
    reg = ensure_champions(spark, data_dir)
    return scoring.score_requests_batch(spark, _requests(spark, data_dir), reg,
                                        output_dir(spark, data_dir, "quarantine", "requests"))


def stream_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the request table as a stream; a rerun resumes from the checkpoint."""
    from souk.plans.scoring import Champions
    from souk.streaming import scoring as streaming
    reg = ensure_champions(spark, data_dir)
    champions = Champions(reg)
    # one stream state per set of champions: a restart with the same champions
    # resumes, new champions score the requests afresh
    base = output_dir(spark, data_dir, "stream", champions.tag())
    # requests land as files named scoring_requests*.parquet in the data folder
    queries = streaming.start_scoring_stream(
        spark, f"{data_dir.rstrip('/')}/scoring_requests*.parquet", champions,
        f"{base}/predictions", f"{base}/quarantine", f"{base}/checkpoint")
    streaming.run_until_caught_up(queries)
    return spark.read.parquet(f"{base}/predictions")


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of the event table read as a stream; a rerun resumes from the checkpoint."""
    from souk.streaming import visits
    base = output_dir(spark, data_dir, "visits")
    # a stream takes a table that is one file only by a pattern; this one fits no other name
    events = visits.event_stream(spark, f"{data_dir.rstrip('/')}/{{events}}.parquet")
    query = visits.start_visit_stream(events, f"{base}/versions", f"{base}/checkpoint")
    query.awaitTermination()
    return visits.latest_visits(spark, f"{base}/versions")


def monitor_delivery_delay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import modeling, monitoring
    reg = ensure_champions(spark, data_dir)
    rows = modeling.training_frames(_ft(spark, data_dir))[modeling.DELIVERY_DELAY.name]
    base, cur = modeling.score_split_with_champion(rows, modeling.DELIVERY_DELAY, reg)
    return monitoring.drift_report(base, cur)


# --- customers and customer care ---------------------------------------------------------

def delivery_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days to promise on each route so that nine in ten orders arrive in time."""
    from souk.plans import customer_care
    return customer_care.delivery_promises(_ft(spark, data_dir).delivery_with_times())


def complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that mark bad reviews."""
    from souk.plans import customer_care
    return customer_care.complaint_words(_wh(spark, data_dir).sources["order_reviews"])


def risk_score_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the champions' risk scores came true on the rows held out from their training."""
    from souk.plans import customer_care, modeling
    specs = (modeling.DELIVERY_DELAY, modeling.REVIEW_NEGATIVE)
    reg = ensure_champions(spark, data_dir, *[spec.name for spec in specs])
    frames = modeling.training_frames(_ft(spark, data_dir))
    held_out = [modeling.score_split_with_champion(frames[spec.name], spec, reg)[1]
                .select(F.lit(spec.name).alias("model_name"), "model_version", "score", "label") for spec in specs]
    return customer_care.score_reliability(held_out[0].unionByName(held_out[1]))


def active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who bought in the last week, four weeks and 364 days, per day and category, from stored daily summaries."""
    from souk.plans import active_customers as active
    wh = _wh(spark, data_dir)
    return active.active_customers(wh.stored("daily_buyers", lambda: active.daily_buyers(wh.fact_orders, wh.dim_customer)), wh.dim_date)


# --- catalog, retrieval and ad hoc SQL ---------------------------------------------------

def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import catalog
    return catalog.catalog_for(spark, _wh(spark, data_dir), read_table(spark, data_dir,
                                                                       "column_docs"))


def build_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = _catalog(spark, data_dir)
    cat.write.mode("overwrite").json(output_dir(spark, data_dir, "catalog"))
    return cat


def embed_catalog_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import catalog
    cat = _catalog(spark, data_dir)
    emb = catalog.embed_documents(cat, "table_name", "text_chunk")
    meta = cat.select(F.col("table_name").alias("id"),
                      F.create_map(F.lit("schema"), F.col("schema"), F.lit("table_name"),
                                   F.col("table_name"), F.lit("columns"),
                                   F.size("columns").cast("string")).alias("metadata"))
    return emb.join(meta, "id")


def catalog_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import catalog
    top = catalog.catalog_top_k(read_table(spark, data_dir, "sql_requests"),
                                _catalog(spark, data_dir))
    return top.drop("text_chunk")


def catalog_search_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well catalog search finds the tables that questions need, by counted words and by learned vectors."""
    from souk.plans import adhoc_sql, catalog, text_vectors
    requests, cat = read_table(spark, data_dir, "sql_requests"), _catalog(spark, data_dir)
    screened = requests.join(adhoc_sql.screen_sql(requests).where("accepted").select("query_id", "safe_sql"), "query_id")
    texts = cat.select("text_chunk").unionAll(requests.where(F.col("question").isNotNull()).select("question"))
    vectors = text_vectors.learn_word_vectors(texts, "text_chunk")
    place = output_dir(spark, data_dir, "text_vectors", uuid.uuid4().hex)
    vectors.write.parquet(f"{place}/words")
    vectors = spark.read.parquet(f"{place}/words")
    (cat.join(text_vectors.embed_texts(cat, vectors, "table_name", "text_chunk"), "table_name", "left")
     .select("table_name", "embedding", "text_chunk", "schema", "description", "columns").write.parquet(f"{place}/tables"))
    return text_vectors.search_quality(screened, cat, catalog.catalog_top_k(requests, cat), spark.read.parquet(f"{place}/tables"), vectors)


def retrieval_context(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import catalog
    top = catalog.catalog_top_k(read_table(spark, data_dir, "sql_requests"),
                                _catalog(spark, data_dir))
    return catalog.retrieval_context(top)


def screen_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.plans import adhoc_sql
    return adhoc_sql.screen_sql(read_table(spark, data_dir, "sql_requests"))


def answer_sql_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expose the stored marts and staging views, run each accepted request.

    Returns one row per result row of each accepted request (query_id,
    status, error, row_number, row_json); refused and failed requests keep
    one row with their status.
    """
    from souk.plans import adhoc_sql
    wh = _wh(spark, data_dir)
    ft = Features(wh)
    views = {**wh.staging, **wh.marts(),
             "ml_delivery_delay_features": ft.ml_delivery_delay_features,
             "ml_review_features": ft.ml_review_features,
             "ml_weekly_demand_features": ft.ml_weekly_demand_features}
    adhoc_sql.register_views(spark, views)
    screened = adhoc_sql.screen_sql(read_table(spark, data_dir, "sql_requests"))
    out = output_dir(spark, data_dir, "answers", uuid.uuid4().hex)
    status = adhoc_sql.run_readonly(spark, screened, out)
    if not status.where(F.col("status") == "ok").isEmpty():
        answers = spark.read.parquet(out).withColumnRenamed("query_id", "answer_id")
    else:
        answers = spark.createDataFrame([], "row_number bigint, row_json string, answer_id bigint")
    return status.join(answers, "answer_id", "left") \
        .select("query_id", "status", "error", "row_number", "row_json")


# --- nearest neighbours ----------------------------------------------------------------

def embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators.neighbours import exact_top_k
    return exact_top_k(read_table(spark, data_dir, "embeddings"))


def approx_embedding_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    from souk.operators.neighbours import approx_top_k
    return approx_top_k(read_table(spark, data_dir, "embeddings"))


def payment_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.payment_type_mix(_wh(spark, data_dir).sources["order_payments"])
