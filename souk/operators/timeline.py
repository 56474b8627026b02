"""What was known of a key at a moment: running sums and the latest entry over time.

An as-of join, a count of what is under way and a sum over a trailing period all
ask for the state of a key just before some moment. Entries say at which time a
state changes and by how much: an order adds one when it comes in and takes
one away when it ends; a sale adds its price and takes it away when it leaves the
period. The state is then the sum of all earlier changes, whatever the question,
and no pair of entries is ever built.

Keys may hold a large share of all entries, so each key's time is cut into days.
Every day hands its total on to the days after it, and only a day's own
entries are gone through in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def state_before(moments: DataFrame, changes: DataFrame, key: str, time: str, sums: Sequence[str], latest: str | None = None) -> DataFrame:
    """`moments` (key, time, ...) with the sum of each of `sums` and the largest `latest` over all strictly earlier changes of its key.

    `changes` holds (key, time) and these columns; NULL changes nothing. Let `latest` be a struct that begins
    with a time to get the latest entry. Sums are 0 and `latest` is NULL where nothing came before.
    Moments and changes without key or time match nothing; repeated moments each keep their row.
    """
    values = [*sums, *([latest] if latest else [])]
    asked = moments.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time).distinct()
    marked = changes.where(F.col(key).isNotNull() & F.col(time).isNotNull()).select(key, time, *values, F.lit(False).alias("_asked"))
    added = [F.sum(name).alias(name) for name in sums] + ([F.max(latest).alias(latest)] if latest else [])
    steps = (marked.unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
             .groupBy(key, time).agg(*added, F.max("_asked").alias("_asked")).withColumn("_day", F.to_date(time)))

    def before(window: Window, prefix: str = "") -> list:
        earlier = window.rowsBetween(Window.unboundedPreceding, -1)
        return ([F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(prefix + name) for name in sums]
                + ([F.max(latest).over(earlier).alias(prefix + latest)] if latest else []))

    days = steps.groupBy(key, "_day").agg(*added)
    handed = days.select(key, "_day", *before(Window.partitionBy(key).orderBy("_day"), "_handed_"))
    within = steps.select(key, time, "_day", "_asked", *before(Window.partitionBy(key, "_day").orderBy(time))).where("_asked")
    state = within.join(handed, [key, "_day"]).select(
        key, time, *[(F.col(name) + F.col(f"_handed_{name}")).alias(name) for name in sums],
        *([F.greatest(latest, f"_handed_{latest}").alias(latest)] if latest else []))
    found = moments.join(state, [key, time], "left")
    return found.withColumns({name: F.coalesce(name, F.lit(0)) for name in sums}).select(*moments.columns, *values)
