"""Weekly category demand: volume filter, dense calendar, lags and time split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MIN_ITEMS = 200
N_LAGS = 4
TEST_WEEKS = 8


def demand_volume_filter(weekly: DataFrame, minimum: int = MIN_ITEMS) -> DataFrame:
    """Per category: total items sold over all weeks and whether it is kept."""
    return (weekly.groupBy("product_category_name_en")
            .agg(F.sum("items_sold").cast("bigint").alias("total_items_sold"))
            .withColumn("kept", F.col("total_items_sold") >= minimum))


def dense_weekly_demand(weekly: DataFrame, minimum: int = MIN_ITEMS) -> DataFrame:
    """Kept categories on one shared calendar of Mondays, zero-filled.

    The calendar bounds are two scalar subqueries; each kept category then
    generates its own run of Mondays, so the grid is built without a cross
    join, and the sparse weeks are left-joined onto it.
    """
    kept = demand_volume_filter(weekly, minimum).where("kept").select("product_category_name_en")
    sparse = weekly.join(kept, "product_category_name_en", "left_semi")
    lo = sparse.agg(F.min("week_start")).scalar()
    hi = sparse.agg(F.max("week_start")).scalar()
    grid = kept.select("product_category_name_en",
                       F.explode(F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    return (grid.join(sparse, ["week_start", "product_category_name_en"], "left")
            .select("week_start", "product_category_name_en",
                    F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
                    F.coalesce("items_sold", F.lit(0)).cast("bigint").alias("items_sold"),
                    F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue")))


def demand_lag_features(dense: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Lags of items_sold, their mean, month and ISO week; rows lacking a lag dropped.

    The window is per category over its weekly series, whose length is the
    calendar's, not the data volume's.
    """
    w = Window.partitionBy("product_category_name_en").orderBy("week_start")
    lags = [F.lag(F.col("items_sold").cast("double"), k).over(w).alias(f"lag_{k}")
            for k in range(1, n_lags + 1)]
    with_lags = dense.select("week_start", "product_category_name_en", "items_sold", *lags)
    return with_lag_features(with_lags.where(F.col(f"lag_{n_lags}").isNotNull()), n_lags)


def with_lag_features(lagged: DataFrame, n_lags: int = N_LAGS) -> DataFrame:
    """Append the mean of the lags and the week's month and ISO week."""
    mean = sum(F.col(f"lag_{k}") for k in range(1, n_lags + 1)) / n_lags
    return (lagged.withColumn("rolling_mean_4", mean)
            .withColumn("month", F.month("week_start"))
            .withColumn("week_of_year", F.weekofyear("week_start")))


def demand_time_split(lagged: DataFrame, test_weeks: int = TEST_WEEKS) -> DataFrame:
    """'train' up to the latest week minus `test_weeks` weeks, 'test' after."""
    latest = lagged.agg(F.max("week_start")).scalar()
    cutoff = F.date_sub(latest, 7 * test_weeks)
    return lagged.withColumn("split", F.when(F.col("week_start") <= cutoff, F.lit("train"))
                             .otherwise(F.lit("test")))
