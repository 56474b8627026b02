"""Approximate two-sample drift from compact, mergeable per-sample summaries.

Each (column, sample) is reduced to a fixed grid of quantiles by Spark's
percentile sketch, which combines map-side and never sorts the sample, plus a
count and a standard deviation. Both statistics are then read off the grids:
the Wasserstein-1 distance is the mean gap between the two quantile functions,
and the Kolmogorov-Smirnov statistic the largest gap between the step
functions the grids define. With G grid points the error is about 1/G plus the
sketch's rank error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from souk.operators.drift import DRIFT_THRESHOLD, _long

GRID = 1000
ACCURACY = 20_000


def approx_numeric_drift(baseline: DataFrame, current: DataFrame, cols: Sequence[str],
                         grid: int = GRID, accuracy: int = ACCURACY) -> DataFrame:
    """Per column: ks_statistic, wasserstein_norm and drifted, approximately.

    A column that has values in one sample only has drifted, with NULL statistics.
    """
    if not cols:
        return baseline.sparkSession.createDataFrame(
            [], "column_name string, ks_statistic double, wasserstein_norm double, drifted boolean")
    probs = [(i + 0.5) / grid for i in range(grid)]
    long = _long(baseline, current, cols, "double").where(F.col("value").isNotNull())
    summaries = long.groupBy("column_name").agg(
        F.percentile_approx(F.when(F.col("sample") == "baseline", F.col("value")), probs, accuracy)
        .alias("qb"),
        F.percentile_approx(F.when(F.col("sample") == "current", F.col("value")), probs, accuracy)
        .alias("qc"),
        F.stddev_samp(F.when(F.col("sample") == "baseline", F.col("value"))).alias("sd"))
    qb, qc = F.col("qb"), F.col("qc")
    w1 = F.aggregate(F.zip_with(qb, qc, lambda a, b: F.abs(a - b)), F.lit(0.0),
                     lambda acc, x: acc + x) / F.lit(float(grid))

    def cdf(q, x):
        return F.size(F.filter(q, lambda v: v <= x)) / F.lit(float(grid))

    points = F.array_distinct(F.concat(qb, qc))
    ks = F.array_max(F.transform(points, lambda x: F.abs(cdf(qb, x) - cdf(qc, x))))
    norm = F.when(F.col("sd") > 0, w1 / F.col("sd"))
    return summaries.select(
        "column_name", ks.alias("ks_statistic"), norm.alias("wasserstein_norm"),
        F.coalesce(norm >= DRIFT_THRESHOLD, ks.isNull()).alias("drifted"))
