"""Model quality metrics as single aggregates over (label, prediction/score).

Each metric is one pass of map-side combined counts; no rows reach the driver.
An empty denominator gives 0 for the classification ratios, as is usual for
these reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from souk.operators.ordered import prefix_totals


def _ratio0(num: Column, den: Column) -> Column:
    return F.when(den > 0, num.cast("double") / den).otherwise(F.lit(0.0))


def classification_counts(df: DataFrame, label: str = "label", prediction: str = "prediction",
                          by: list[str] | None = None) -> DataFrame:
    """rows, tp, fp, fn, tn and correct for class 1, optionally per group."""
    y, p = F.col(label).cast("int"), F.col(prediction).cast("int")
    aggs = [F.count(F.lit(1)).alias("rows"),
            F.count_if((y == 1) & (p == 1)).alias("tp"),
            F.count_if((y == 0) & (p == 1)).alias("fp"),
            F.count_if((y == 1) & (p == 0)).alias("fn"),
            F.count_if((y == 0) & (p == 0)).alias("tn"),
            F.count_if(y == p).alias("correct")]
    return df.groupBy(*(by or [])).agg(*aggs)


def classification_metrics(df: DataFrame, label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """One row: rows, accuracy, and precision, recall and F1 of class 1."""
    c = classification_counts(df, label, prediction)
    precision = _ratio0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio0(F.col("tp"), F.col("tp") + F.col("fn"))
    return (c.select("rows", _ratio0(F.col("correct"), F.col("rows")).alias("accuracy"),
                     precision.alias("precision"), recall.alias("recall"))
            .withColumn("f1", _ratio0(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall"))))


def confusion_matrix(df: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """One row per (actual, predicted) in {0, 1} x {0, 1}, zeros included."""
    c = classification_counts(df, label, prediction)
    cells = F.array(*[F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"),
                               F.col(n).alias("rows"))
                      for a, p, n in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return c.select(F.explode(cells).alias("_c")).select("_c.*")


def per_class_report(df: DataFrame, label: str, prediction: str, by: str) -> DataFrame:
    """Per group and class 0/1: support, predicted, correct, precision, recall,
    F1 and the group's accuracy."""
    c = classification_counts(df, label, prediction, [by])
    cls = F.array(
        F.struct(F.lit(0).alias("class"), (F.col("tn") + F.col("fp")).alias("support"),
                 (F.col("tn") + F.col("fn")).alias("predicted"), F.col("tn").alias("correct")),
        F.struct(F.lit(1).alias("class"), (F.col("tp") + F.col("fn")).alias("support"),
                 (F.col("tp") + F.col("fp")).alias("predicted"), F.col("tp").alias("correct")))
    rows = c.select(by, _ratio0(F.col("correct"), F.col("rows")).alias("accuracy"),
                    F.explode(cls).alias("_c")).select(by, "_c.*", "accuracy")
    precision = _ratio0(F.col("correct"), F.col("predicted"))
    recall = _ratio0(F.col("correct"), F.col("support"))
    return (rows.withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", _ratio0(2 * F.col("precision") * F.col("recall"),
                                      F.col("precision") + F.col("recall")))
            .select(by, "class", "support", "predicted", "correct", "precision", "recall", "f1",
                    "accuracy"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: positives, negatives and the area under the ROC curve.

    AUC is the share of (positive, negative) pairs where the positive scores
    higher, ties counting one half, computed without forming pairs: counts per
    distinct score, then for each score the number of negatives below it (a
    distributed running sum). NULL when a class is absent.
    """
    y = F.col(label).cast("int")
    per_score = (df.where(F.col(score).isNotNull() & y.isin(0, 1))
                 .groupBy(F.col(score).cast("double").alias("s"))
                 .agg(F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")))
    ranked = prefix_totals(per_score, [], "s", ["neg"])
    wins = F.col("pos") * (F.col("neg_before") + F.col("neg") * 0.5)
    agg = ranked.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                     F.sum(wins.cast("double")).alias("_wins"))
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return agg.select(
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"),
        F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def forecast_metrics(df: DataFrame, actual: str = "actual",
                     forecast: str = "forecast") -> DataFrame:
    """One row: rows, MAE, RMSE and WAPE (sum |error| / sum actual, NULL at 0)."""
    err = F.col(forecast).cast("double") - F.col(actual).cast("double")
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.sum(F.abs(err)).alias("_abs"), F.sum(F.col(actual).cast("double")).alias("_act"))
    return agg.select("rows", "mae", "rmse",
                      F.when(F.col("_act") != 0, F.col("_abs") / F.col("_act")).alias("wape"))
