"""Weekly drift of live scoring requests against the rows each model was trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators import drift
from souk.plans.modeling import MODELS, ModelSpec
from souk.plans.monitoring import MAX_NUMERIC_LEVELS
from souk.plans.scoring import typed_features
from souk.session import snapshot

FEATURE = ["model_name", "column_name"]
GROUP = [*FEATURE, "week_start"]


def _values(rows: DataFrame, spec: ModelSpec, week: Column) -> DataFrame:
    """One row per feature value: as `number` for numeric features (true is 1, -0 is 0), else as `text`."""
    no_number, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    packed = [F.struct(F.lit(c).alias("column_name"), (F.col(c).cast("double") + F.lit(0.0)).alias("number"),
                       no_text.alias("text")) for c in spec.numeric]
    packed += [F.struct(F.lit(c).alias("column_name"), no_number.alias("number"), F.col(c).alias("text"))
               for c in spec.categorical]
    return (rows.select(week.alias("week_start"), F.explode(F.array(*packed)).alias("_v"))
            .select(F.lit(spec.name).alias("model_name"), "week_start", "_v.*"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def live_request_drift(valid: DataFrame, training: dict[str, DataFrame]) -> DataFrame:
    """Per model, week of arrival and feature: how far the requests are from the training rows.

    `valid` holds the valid requests, `training` the complete training rows of
    each model. Numeric features with more than five values are compared by
    normalised Wasserstein distance, all others by Jensen-Shannon distance; both
    are NULL without training rows. All values are counted once; from there on
    only distinct values with their counts are moved.
    """
    arrived = F.date_trunc("week", "received_at").cast("date")
    live = _union([_values(typed_features(valid.where(F.col("model_name") == name), spec), spec, arrived)
                   for name, spec in MODELS.items()])
    known = _union([_values(training[name], spec, F.lit(None).cast("date")) for name, spec in MODELS.items()])
    counts = snapshot(live.unionByName(known).groupBy(*GROUP, "number", "text").agg(F.count(F.lit(1)).alias("n")))
    # one row per model and week, per feature, or per both: small whatever the number of requests
    weeks = valid.groupBy("model_name", arrived.alias("week_start")).agg(F.count(F.lit(1)).alias("requests"))
    kinds = counts.groupBy(*FEATURE).agg((F.count_distinct("number") > MAX_NUMERIC_LEVELS).alias("_wide"))
    spread = known.groupBy(*FEATURE).agg(F.stddev_samp("number").alias("sd"))

    current, baseline = counts.where(F.col("week_start").isNotNull()), counts.where(F.col("week_start").isNull())
    against = baseline.drop("week_start").join(F.broadcast(weeks.drop("requests")), "model_name")
    both = (current.withColumns({"nb": F.lit(0), "nc": F.col("n")}).drop("n")
            .unionByName(against.withColumns({"nb": F.col("n"), "nc": F.lit(0)}).drop("n"))
            .groupBy(*GROUP, "number", "text").agg(F.sum("nb").alias("nb"), F.sum("nc").alias("nc"))
            .join(F.broadcast(kinds), FEATURE))
    sizes = (both.groupBy(*GROUP).agg(F.sum("nb").alias("tb"), F.sum("nc").alias("tc"))
             .join(F.broadcast(spread), FEATURE, "left"))
    wide = both.where("_wide").select(*GROUP, F.col("number").alias("value"), "nb", "nc")
    far = drift.distribution_gaps(wide, sizes, GROUP).select(
        *GROUP, F.lit("wasserstein_norm").alias("measure"), F.col("wasserstein_norm").alias("drift"))
    apart = drift.share_distances(both.where(~F.col("_wide")), GROUP).select(
        *GROUP, F.lit("js_distance").alias("measure"), F.col("js_distance").alias("drift"))
    return (far.unionByName(apart).join(F.broadcast(sizes.select(*GROUP, "tb")), GROUP)
            .join(F.broadcast(weeks), ["model_name", "week_start"])
            .withColumn("drift", F.when(F.col("tb") > 0, F.col("drift")))
            .select("model_name", "week_start", "column_name", "requests", "measure", "drift",
                    (F.col("drift") >= drift.DRIFT_THRESHOLD).alias("drifted")))
