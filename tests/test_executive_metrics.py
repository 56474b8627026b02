"""Dashboard figures: a case worked by hand, and subtotals that add up over the whole shop."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from souk import jobs
from souk.plans.analytics import executive_metrics


def test_orders_count_once_per_group(spark):
    fact = spark.createDataFrame([
        ("o1", "c1", date(2023, 1, 5), "toys", Decimal("10.00")),
        ("o1", "c1", date(2023, 1, 5), "toys", Decimal("5.00")),
        ("o1", "c1", date(2023, 1, 5), None, Decimal("1.00")),
        ("o2", "c2", date(2023, 2, 1), "toys", Decimal("2.00")),
        ("o3", "c3", date(2023, 2, 9), "toys", Decimal("4.00")),
    ], "order_id string, customer_id string, order_date date, product_category_name_en string, price decimal(10,2)")
    customers = spark.createDataFrame([("c1", "ann", "SP"), ("c2", "ann", "SP"), ("c3", "bob", "RJ")],
                                      "customer_id string, customer_unique_id string, state string")
    delivery = spark.createDataFrame([("o1", 1), ("o2", 0)], "order_id string, is_late int")
    reviews = spark.createDataFrame([("o1", 2)], "order_id string, review_score int")
    rows = executive_metrics(fact, customers, delivery, reviews).collect()
    found = {tuple(r[:4]): tuple(r[4:]) for r in rows}
    assert len(found) == len(rows)
    assert found["", None, None, None] == (3, 2, 5, Decimal("22.00"), 0.5, 2.0)
    assert found["product_category_name_en", None, None, None] == (1, 1, 1, Decimal("1.00"), 1.0, 2.0)
    assert found["product_category_name_en", None, None, "toys"] == (3, 2, 4, Decimal("21.00"), 0.5, 2.0)
    assert found["customer_state", None, "SP", None] == (2, 1, 4, Decimal("18.00"), 0.5, 2.0)
    assert found["month,customer_state", date(2023, 2, 1), "RJ", None] == (1, 1, 1, Decimal("4.00"), None, None)
    assert {key[0] for key in found} == {
        "", "month", "customer_state", "product_category_name_en", "month,customer_state",
        "month,product_category_name_en", "customer_state,product_category_name_en",
        "month,customer_state,product_category_name_en"}


def test_subtotals_add_up(spark, sf0001):
    sums = (jobs.executive_metrics(spark, sf0001).groupBy("grouped_by")
            .agg(F.sum("items").alias("items"), F.sum("revenue").alias("revenue")).collect())
    fact = jobs.fact_orders(spark, sf0001).agg(F.count(F.lit(1)), F.sum("price")).first()
    assert len(sums) == 8
    assert {(r["items"], r["revenue"]) for r in sums} == {tuple(fact)}
