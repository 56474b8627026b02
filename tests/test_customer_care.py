"""Customer reports against plain computations over small made-up rows."""

import datetime as dt
import random

from souk import jobs
from souk.plans.active_customers import active_customers, daily_buyers

FIRST = dt.date(2023, 1, 1)


def test_people_count_once_in_every_period(spark):
    rng = random.Random(5)
    sales = [(f"c{rng.randrange(60)}", FIRST + dt.timedelta(days=rng.choice([0, 3, 40, 41, 300, 420]) + rng.randrange(9)), rng.choice(["toys", "toys", None]))
             for _ in range(300)]
    fact = spark.createDataFrame(sales, "customer_id string, order_date date, product_category_name_en string")
    # two customer rows of one person each
    people = spark.createDataFrame([(f"c{i}", f"p{i // 2}", "SP" if i % 3 else "RJ") for i in range(60)],
                                   "customer_id string, customer_unique_id string, state string")
    found = {(r.day, r.product_category_name_en): r[2:] for r in active_customers(daily_buyers(fact, people)).collect()}
    expected = {}
    for number in range((max(day for _, day, _ in sales) - min(day for _, day, _ in sales)).days + 1):
        day = min(day for _, day, _ in sales) + dt.timedelta(days=number)
        for category in ("toys", None):
            counts = tuple(len({int(c[1:]) // 2 for c, sold, kind in sales if kind == category and 0 <= (day - sold).days < length})
                           for length in (7, 28, 364))
            if counts[2]:
                expected[day, category] = counts
    assert found == expected  # small sets are counted exactly


def test_no_sales_give_no_active_customers(spark):
    fact = spark.createDataFrame([], "customer_id string, order_date date, product_category_name_en string")
    people = spark.createDataFrame([], "customer_id string, customer_unique_id string, state string")
    assert active_customers(daily_buyers(fact, people)).count() == 0


def test_promises_hold_for_nine_in_ten(spark, sf0001):
    for row in jobs.delivery_promises(spark, sf0001).collect():
        assert row.typical_days <= row.suggested_days and 0 <= row.on_time_share <= 1


def test_drift_depends_on_the_cutoff(spark, sf0001):
    early, late = [{tuple(r) for r in jobs.performance_comparison(spark, sf0001, dt.date(year, 6, 1)).collect()} for year in (2023, 2024)]
    assert early != late
