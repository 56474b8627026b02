"""Data tests in the failing-rows style: each returns the rows that break a
rule, so an empty result is a pass, plus one-number counting forms for suites.

NULL handling follows the usual data-test conventions: a NULL value is never a
duplicate, never an orphan and never outside an accepted list.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose `col` is NULL."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """One row per repeated non-NULL value of `cols`, with its count `n`."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    present = df.where(all_not_null(cols))
    return present.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-NULL `col` has no `field` value in `parent`."""
    keys = parent.select(F.col(field).alias(col)).where(F.col(col).isNotNull())
    return child.where(F.col(col).isNotNull()).join(keys, col, "left_anti")


def check_accepted_values(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """One row per non-NULL value of `col` outside `values`, with its count `n`."""
    values = list(values)
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(values))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n")))


def all_not_null(cols: Sequence[str]) -> Column:
    """True when every column in `cols` is non-NULL."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
