"""Hand-worked cases for the rules that are easy to get subtly wrong.

All rows here are made up for the tests.
"""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from souk.functions import haversine_km, parse_time
from souk.operators import  metrics, quality
from souk.operators.rows import keep_last
from souk.plans import analytics, cleaning, demand, features, warehouse
from souk.plans.adhoc_sql import screen_sql
from souk.sources.csv import read_csv_export

T = dt.datetime


def test_csv_keeps_leading_zeros_and_multiline_quotes(spark, tmp_path):
    (tmp_path / "sellers.csv").write_text(
        "seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01037,city,SP\n")
    (tmp_path / "order_reviews.csv").write_text(
        "review_id,order_id,review_score,review_comment_title,review_comment_message,"
        "review_creation_date,review_answer_timestamp,source_line\n"
        'r1,o1,5,,"line one\nsaid ""fine""",2017-01-01 00:00:00,,1\n')
    sellers = read_csv_export(spark, str(tmp_path / "sellers.csv"), "sellers").collect()
    assert sellers[0]["seller_zip_code_prefix"] == "01037"
    reviews = read_csv_export(spark, str(tmp_path / "order_reviews.csv"), "order_reviews").collect()
    assert len(reviews) == 1
    assert reviews[0]["review_comment_message"] == 'line one\nsaid "fine"'


def test_csv_columns_are_found_by_name_and_text_stays_as_it_was(spark, tmp_path):
    (tmp_path / "sellers.csv").write_bytes(
        b'seller_state,seller_city,seller_id,seller_zip_code_prefix\nSP," a\r\nb, ""c"" ",s1,00007\n"",x ,s2,1\n')
    rows = sorted(map(tuple, read_csv_export(spark, str(tmp_path / "sellers.csv"), "sellers").collect()))
    assert rows == [("s1", "00007", ' a\r\nb, "c" ', "SP"), ("s2", "1", "x ", None)]


def test_time_text_parsing(spark):
    rows = [("2023-01-05 10:11:12",), ("2023-01-05",), ("0000-00-00 00:00:00",),
            ("2023-02-30 00:00:00",), (" 2023-01-05",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(parse_time("s")).collect()]
    assert got == [T(2023, 1, 5, 10, 11, 12), T(2023, 1, 5), None, None, None, None, None]


def test_keep_last_takes_largest_source_line(spark):
    df = spark.createDataFrame([("r1", "o1", 5, 1), ("r1", "o1", 2, 7), ("r2", "o2", 4, 3)],
                               "review_id string, order_id string, review_score int, source_line long")
    got = {r.review_id: r.review_score for r in keep_last(df, ["review_id"], "source_line").collect()}
    assert got == {"r1": 2, "r2": 4}


def test_patch_adds_missing_categories_only(spark):
    tr = spark.createDataFrame([("a", "A")], "product_category_name string, product_category_name_english string")
    products = spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", None), ("p4", "b")],
                                     "product_id string, product_category_name string")
    got = sorted(tuple(r) for r in cleaning.patched_category_translation(tr, products).collect())
    assert got == [("a", "A", False), ("b", "b", True)]


def test_modal_city_ties_go_to_smallest(spark):
    geo = spark.createDataFrame(
        [("z", Decimal("1.0"), Decimal("2.0"), c, "S") for c in ["c", "c", "a", "a", "b"]],
        "geolocation_zip_code_prefix string, geolocation_lat decimal(10,7), "
        "geolocation_lng decimal(10,7), geolocation_city string, geolocation_state string")
    row = warehouse.zip_centroids(geo).collect()[0]
    assert row["city"] == "a" and row["lat"] == Decimal("1.00000000000")


def test_payment_summary(spark):
    pay = spark.createDataFrame(
        [("o1", 1, "credit_card", 3, Decimal("80.00")), ("o1", 2, "voucher", 1, Decimal("10.00")),
         ("o1", 3, "voucher", 1, Decimal("10.00"))],
        "order_id string, payment_sequential smallint, payment_type string, "
        "payment_installments smallint, payment_value decimal(10,2)")
    r = warehouse.order_payment_summary(pay).collect()[0]
    assert (r.total_payment_value, r.payment_methods_count, r.max_installments) == (Decimal("100.00"), 2, 3)


def test_dim_date_span_and_weekday(spark):
    orders = spark.createDataFrame([(T(2016, 12, 30, 10),), (T(2017, 1, 2, 23),)],
                                   "order_purchase_timestamp timestamp_ntz")
    rows = {r.date_day: r for r in warehouse.dim_date(orders).collect()}
    assert len(rows) == 4
    jan1 = rows[dt.date(2017, 1, 1)]
    assert jan1.day_of_week == 0 and jan1.is_weekend and jan1.month_name == "January"


def _fact(spark, rows):
    return spark.createDataFrame(rows, (
        "order_id string, order_item_id smallint, customer_id string, seller_id string, "
        "order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz, "
        "order_total_payment_value decimal(20,2), payment_methods_count long, "
        "max_installments smallint, price decimal(10,2), freight_value decimal(10,2), "
        "product_category_name_en string")) \
        .withColumn("order_date", F.to_date("order_purchase_timestamp"))


def test_fact_repeats_order_payment_and_bq7_counts_orders_once(spark):
    items = spark.createDataFrame(
        [("o1", 1, "p1", "s1", T(2017, 1, 1), Decimal("60.00"), Decimal("0.00"), "art", "SP"),
         ("o1", 2, "p2", "s1", T(2017, 1, 1), Decimal("40.00"), Decimal("0.00"), "art", "SP")],
        "order_id string, order_item_id smallint, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price decimal(10,2), freight_value decimal(10,2), "
        "product_category_name_en string, seller_state string")
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", T(2017, 1, 1), None, T(2017, 1, 10)),
         ("o2", "c2", "created", T(2017, 1, 1), None, T(2017, 1, 10))],
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz")
    pay = spark.createDataFrame([("o1", Decimal("100.00"), 1, 1)],
                                "order_id string, total_payment_value decimal(20,2), "
                                "payment_methods_count long, max_installments smallint")
    fact = warehouse.fact_orders(items, orders, pay)
    rows = fact.collect()
    assert len(rows) == 2 and all(r.order_total_payment_value == Decimal("100.00") for r in rows)
    bq7 = analytics.order_value_by_payment_methods(fact).collect()
    assert [(r.payment_methods_count, r.avg_order_value, r.orders) for r in bq7] == [(1, Decimal("100.00"), 1)]


def test_delivery_days_counts_items(spark):
    rows = [("o1", 1, "c1", "s", "delivered", T(2017, 1, 1), T(2017, 1, 2), T(2017, 1, 9), None, None, None, Decimal("1"), Decimal("0"), "a"),
            ("o1", 2, "c1", "s", "delivered", T(2017, 1, 1), T(2017, 1, 2), T(2017, 1, 9), None, None, None, Decimal("1"), Decimal("0"), "a"),
            ("o2", 1, "c2", "s", "delivered", T(2017, 1, 1), T(2017, 1, 5), T(2017, 1, 9), None, None, None, Decimal("1"), Decimal("0"), "a")]
    fact = _fact(spark, rows)
    cust = spark.createDataFrame([("c1", "SP"), ("c2", "SP")], "customer_id string, state string")
    r = analytics.delivery_days_by_state(fact, cust).collect()[0]
    assert r.avg_delivery_days == Decimal("2.0") and r.delivered_orders == 3


def test_rollup_takes_independent_minimums(spark):
    rows = [("o1", 1, "c1", "s2", "delivered", T(2017, 1, 1), T(2017, 1, 2), T(2017, 1, 9), None, None, None, Decimal("1"), Decimal("0"), "art"),
            ("o1", 2, "c1", "s1", "delivered", T(2017, 1, 1), T(2017, 1, 2), T(2017, 1, 9), None, None, None, Decimal("1"), Decimal("0"), "toys"),
            ("o2", 1, "c1", "s1", "DELIVERED", T(2017, 1, 1), T(2017, 1, 2), T(2017, 1, 9), None, None, None, Decimal("1"), Decimal("0"), "toys")]
    r = features.delivered_order_rollup(_fact(spark, rows)).collect()
    assert len(r) == 1 and (r[0].seller_id, r[0].product_category_name_en) == ("s1", "art")


def test_haversine(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (5.0, 5.0, 5.0, 5.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(haversine_km("a", "b", "c", "d")).collect()]
    assert math.isclose(got[0], 111.195, abs_tol=1e-3) and got[1] == 0.0 and got[2] is None


def test_lateness_and_review_durations(spark):
    rollup = spark.createDataFrame(
        [("o1", "c1", "s1", T(2017, 1, 1, 18), T(2017, 1, 3, 6), T(2017, 1, 3, 6)),
         ("o2", "c1", "s1", T(2017, 1, 1, 18), T(2017, 1, 3, 6, 0, 1), T(2017, 1, 3, 6))],
        "order_id string, customer_id string, seller_id string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, order_estimated_delivery_date timestamp_ntz")
    for c, t in [("order_price", "decimal(20,2)"), ("order_freight_value", "decimal(20,2)"),
                 ("item_count", "long"), ("order_total_payment_value", "decimal(20,2)"),
                 ("payment_methods_count", "long"), ("max_installments", "smallint"),
                 ("product_category_name_en", "string")]:
        rollup = rollup.withColumn(c, F.lit(None).cast(t))
    cust = spark.createDataFrame([("c1", "SP", "01000")], "customer_id string, state string, zip_code_prefix string")
    sell = spark.createDataFrame([("s1", "RJ", "99999")], "seller_id string, state string, zip_code_prefix string")
    cz = spark.createDataFrame([("01000", Decimal("0"), Decimal("0"), "x", "SP")],
                               "zip_code_prefix string, lat decimal(14,11), lng decimal(14,11), city string, state string")
    delivery = features.delivery_delay_features(rollup, cust, sell, cz)
    late = {r.order_id: (r.is_late, r.seller_customer_distance_km) for r in delivery.collect()}
    assert late == {"o1": (0, None), "o2": (1, None)}
    reviews = spark.createDataFrame([("r1", "o1", 5), ("r2", "o1", 2)],
                                    "review_id string, order_id string, review_score smallint")
    r = features.review_features(delivery, reviews).where("order_id = 'o1'").collect()[0]
    assert (r.review_score, r.is_negative_review, r.delivery_days) == (2, 1, 1.5)


def test_week_start_month_and_iso_week(spark):
    fact = spark.createDataFrame([("o1", dt.date(2017, 1, 1), "art", Decimal("5.00"))],
                                 "order_id string, order_date date, product_category_name_en string, price decimal(10,2)")
    w = features.weekly_demand(fact).collect()[0]
    assert w.week_start == dt.date(2016, 12, 26)
    lag_cols = spark.createDataFrame([(dt.date(2016, 12, 26),)], "week_start date") \
        .select(F.month("week_start"), F.weekofyear("week_start")).collect()[0]
    assert tuple(lag_cols) == (12, 52)


def test_volume_filter_threshold(spark):
    weekly = spark.createDataFrame([(dt.date(2017, 1, 2), "a", 199), (dt.date(2017, 1, 2), "b", 200)],
                                   "week_start date, product_category_name_en string, items_sold long")
    got = {r.product_category_name_en: r.kept for r in demand.demand_volume_filter(weekly).collect()}
    assert got == {"a": False, "b": True}


def test_gap_fill_and_lags(spark):
    mondays = [dt.date(2017, 1, 2) + dt.timedelta(weeks=i) for i in range(5)]
    sales = [4, None, 8, 12, 5]
    weekly = spark.createDataFrame(
        [(d, "a", 1, s, Decimal("1.00")) for d, s in zip(mondays, sales) if s is not None],
        "week_start date, product_category_name_en string, orders long, items_sold long, revenue decimal(20,2)")
    dense = demand.dense_weekly_demand(weekly, minimum=0)
    assert dense.count() == 5
    rows = demand.demand_lag_features(dense).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.lag_1, r.lag_2, r.lag_3, r.lag_4, r.rolling_mean_4, r.items_sold) == (12, 8, 0, 4, 6, 5)


def test_auc_counts_ties_half(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)], "label int, score double")
    r = metrics.roc_auc(df).collect()[0]
    assert (r.positives, r.negatives, r.auc) == (2, 2, 0.875)


def test_auc_null_with_one_class(spark):
    df = spark.createDataFrame([(1, 0.9), (1, 0.5)], "label int, score double")
    assert metrics.roc_auc(df).collect()[0].auc is None


def test_forecast_metrics(spark):
    df = spark.createDataFrame([(0.0, -2.0), (10.0, 6.0)], "actual double, raw double") \
        .withColumn("forecast", F.greatest(F.col("raw"), F.lit(0.0)))
    r = metrics.forecast_metrics(df).collect()[0]
    assert (r.mae, round(r.rmse, 3), r.wape) == (2.0, 2.828, 0.4)


def test_classification_metrics_empty_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    r = metrics.classification_metrics(df).collect()[0]
    assert (r.accuracy, r.precision, r.recall, r.f1) == (1.0, 0.0, 0.0, 0.0)
    cells = {(c.actual, c.predicted): c.rows for c in metrics.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 0, (1, 0): 0, (1, 1): 0}


def test_null_values_never_fail_key_tests(spark):
    child = spark.createDataFrame([(None,), (None,)], "k string")
    parent = spark.createDataFrame([("x",)], "k string")
    assert quality.check_unique(child, "k").count() == 0
    assert quality.check_relationships(child, "k", parent, "k").count() == 0
    assert quality.check_accepted_values(child, "k", ["x"]).count() == 0
    bad = spark.createDataFrame([("x",), ("x",), ("y",)], "k string")
    assert quality.check_unique(bad, "k").count() == 1
    assert quality.check_relationships(bad, "k", parent, "k").count() == 1
    assert quality.check_accepted_values(bad, "k", ["x"]).collect()[0].n == 1


def test_screen_sql_rules(spark):
    texts = ["select 1;", "select 1; select 2", "select 'drop'", "show tables",
             "select 'created'", "select shipping_limit_date from t", "```sql\nSELECT 2\n```",
             "  with x as (select 1) select * from x;;"]
    df = spark.createDataFrame(list(enumerate(texts)), "query_id long, sql_text string")
    got = {r.query_id: (r.accepted, r.reason, r.safe_sql) for r in screen_sql(df).collect()}
    assert got[0] == (True, None, "select 1 LIMIT 200")
    assert got[1] == (False, "multiple_statements", None)
    assert got[2] == (False, "forbidden:drop", None)
    assert got[3] == (False, "not_select", None)
    assert got[4] == (True, None, "select 'created' LIMIT 200")
    assert got[5] == (True, None, "select shipping_limit_date from t")
    assert got[6] == (True, None, "SELECT 2 LIMIT 200")
    assert got[7] == (True, None, "with x as (select 1) select * from x LIMIT 200")
