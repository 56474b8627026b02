"""How many different people bought in a period, from daily summaries that add up.

People who buy on several days must count once, so daily numbers cannot be added.
The stored summaries are sketches of the sets of people (HyperLogLog): merged,
they give the number of people in any period, state or category without a look at
the orders. With 2^14 registers the standard error is 0.8 percent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REGISTERS_LOG2 = 14
CATEGORY = "product_category_name_en"


def daily_buyers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per day, customer state and category: a sketch of the people who bought."""
    people = customers.select("customer_id", "customer_unique_id", F.col("state").alias("customer_state"))
    return (fact.where(F.col("order_date").isNotNull()).select("customer_id", F.col("order_date").alias("day"), CATEGORY)
            .join(people, "customer_id")
            .groupBy("day", "customer_state", CATEGORY).agg(F.hll_sketch_agg("customer_unique_id", REGISTERS_LOG2).alias("buyers")))


def active_customers(daily: DataFrame, calendar: DataFrame | None = None) -> DataFrame:
    """Per day and category: people who bought in the 7, 28 and 364 days that end with the day.

    Days run from the first to the last `date_day` of the calendar, by default of the sales. Longer periods are merged from shorter
    ones: four weeks from four times one, 364 days from thirteen times four weeks.
    """
    sold = daily.groupBy("day", CATEGORY).agg(F.hll_union_agg("buyers").alias("buyers"))
    days = sold.select("day") if calendar is None else calendar.select(F.col("date_day").alias("day"))
    first, last = days.agg(F.min("day")).scalar(), days.agg(F.max("day")).scalar()
    every_day = sold.select(CATEGORY).distinct().select(F.explode(F.sequence(first, last)).alias("day"), CATEGORY)
    # every category gets a row for every day, so that a period is a fixed number of rows
    dense = (sold.unionByName(every_day, allowMissingColumns=True).groupBy("day", CATEGORY)
             .agg(F.max("buyers").alias("buyers")).withColumn("_number", F.unix_date("day")))

    def merged(column: str, step: int, times: int):
        """The union of a column's values at the day and `times` - 1 earlier ones, `step` days apart."""
        own = Window.partitionBy(CATEGORY, F.col("_number") % step).orderBy("_number").rowsBetween(1 - times, 0)
        # NULL for nobody: the union of no sketches would have fewer registers than the others
        return F.when(F.count(column).over(own) > 0, F.hll_union_agg(column).over(own))

    periods = (dense.withColumn("_week", merged("buyers", 1, 7)).withColumn("_month", merged("_week", 7, 4))
               .withColumn("_year", merged("_month", 28, 13)))
    people = {name: F.coalesce(F.hll_sketch_estimate(column), F.lit(0))
              for name, column in (("buyers_7_days", "_week"), ("buyers_28_days", "_month"), ("buyers_364_days", "_year"))}
    return periods.select("day", CATEGORY, *[count.alias(name) for name, count in people.items()]).where("buyers_364_days > 0")
