"""Rows of the partner shop that the load sets aside, and live requests that drift. All rows are made up for the tests."""

import datetime as dt
import json
import math

import pytest

from souk.plans import cleaning
from souk.plans.live_drift import live_request_drift
from souk.plans.modeling import MODELS, WEEKLY_DEMAND
from souk.plans.warehouse import Warehouse
from souk.sources.raw import RAW_SCHEMAS, SHOP_TABLES

DAY = "2023-01-01 00:00:00"


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("shop")
    own = {
        "category_translation": [("toys", "toys_en")],
        "products": [("p1", "toys", *[1] * 7)],
        "sellers": [("s1", "01000", "city", "SP")],
        "customers": [("c1", "u1", "01000", "city", "SP")],
        "geolocation": [("01000", 1.0, 2.0, "city", "SP"), ("02000", 5e5, 2.0, "city", "SP")],
        "market_orders": [("o1", "c1", "delivered", DAY, None, None, DAY, DAY)],
        "order_items": [("o1", 1, "p1", "s1", DAY, 1.0, 1.0)],
        "order_payments": [("o1", 1, "boleto", 1, 2.0)],
        "order_reviews": [("r1", "o1", 5, None, None, DAY, None, 1)],
    }
    partner = [
        dict(source_table="market_orders", order_id="o2", customer_id="c1", order_status="Shipped",
             order_purchase_timestamp=DAY, order_estimated_delivery_date=DAY),
        dict(source_table="market_orders", order_id="o3", customer_id="c9", order_status="created",
             order_purchase_timestamp="soon", order_estimated_delivery_date=DAY),
        dict(source_table="order_items", order_id="o3", order_item_id=1, product_id="p1", seller_id="s1",
             shipping_limit_date=DAY, price=1.0, freight_value=0.0),
        dict(source_table="order_payments", order_id="o1", payment_sequential=1, payment_type="boleto",
             payment_installments=1, payment_value=2.0),
        dict(source_table="order_payments", order_id="o1", payment_type="boleto", payment_installments=1, payment_value=2.0),
        dict(source_table="order_reviews", review_id="r1", order_id="o1", review_score=9, review_creation_date=DAY),
        dict(source_table="sellers", seller_id="s2", seller_zip_code_prefix="02000", seller_city="city"),
    ]
    names = RAW_SCHEMAS["partner_exports"].names
    rows = {**own, "partner_exports": [tuple({**r, "source_line": 10 + i}.get(n) for n in names) for i, r in enumerate(partner)]}
    for name in (*SHOP_TABLES, "partner_exports"):
        spark.createDataFrame(rows[name], RAW_SCHEMAS[name]).coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return Warehouse.over(cleaning.JoinedTables(spark, str(folder)), str(folder / "store"))


def test_quarantine_names_rules_and_offending_text(shop):
    found = sorted(map(tuple, cleaning.quarantine_report(shop.sources).collect()), key=repr)
    assert found == sorted([
        ("geolocation", "02000", "not_null:geolocation_lat", "500000.0"),
        ("market_orders", "o3", "missing_parent:customer_id", "c9"),
        ("market_orders", "o3", "not_null:order_purchase_timestamp", "soon"),
        ("order_items", "o3/1", "missing_parent:order_id", "o3"),
        ("order_payments", "o1/1", "duplicate_key", "o1/1"),
        ("order_payments", "o1/1", "duplicate_key", "o1/1"),
        ("order_reviews", "r1", "score_range", "9"),
        ("sellers", "s2", "not_null:seller_state", None),
    ], key=repr)


def test_weekly_drift_of_requests(spark):
    def row(i, shift=0.0, name="toys"):
        return {"lag_1": i + shift, "lag_2": 1.0, "lag_3": 1.0, "lag_4": 1.0, "rolling_mean_4": 1.0, "month": 7,
                "week_of_year": 27, "product_category_name_en": name}

    training = {name: spark.createDataFrame([], ", ".join([*[f"{c} double" for c in spec.numeric],
                                                           *[f"{c} string" for c in spec.categorical]]))
                for name, spec in MODELS.items()}
    columns = [*WEEKLY_DEMAND.numeric, *WEEKLY_DEMAND.categorical]
    training[WEEKLY_DEMAND.name] = spark.createDataFrame(
        [tuple(row(float(i))[c] for c in columns) for i in range(10)],
        "lag_1 double, lag_2 double, lag_3 double, lag_4 double, rolling_mean_4 double, month int, week_of_year int, "
        "product_category_name_en string")
    weeks = [(dt.datetime(2024, 7, 1), row(i)) for i in range(10)] + [(dt.datetime(2024, 7, 14), row(i, 7, "tools")) for i in range(10)]
    valid = spark.createDataFrame([(str(n), at, WEEKLY_DEMAND.name, json.dumps(body)) for n, (at, body) in enumerate(weeks)],
                                  "request_id string, received_at timestamp_ntz, model_name string, body string")
    found = {(r.week_start.day, r.column_name): r for r in live_request_drift(valid, training).collect()}
    assert len(found) == 2 * len(columns) and all(r.requests == 10 for r in found.values())
    assert all(r.drift == 0 and not r.drifted for (day, _), r in found.items() if day == 1)
    assert found[8, "lag_1"].measure == "wasserstein_norm"
    assert found[8, "lag_1"].drift == pytest.approx(7 / math.sqrt(82.5 / 9))
    assert found[8, "product_category_name_en"].drift == pytest.approx(math.sqrt(math.log(2)))
    assert found[8, "month"].measure == "js_distance" and found[8, "month"].drift == 0
