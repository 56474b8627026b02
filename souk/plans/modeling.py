"""The three models: feature lists, preparation, training, evaluation and
the version registry.

Training uses MLlib estimators on the cluster; only the vocabulary (one row
per categorical level), metrics and fitted trees ever reach the driver. A model
version is a saved MLlib model plus one row in the runs table holding its
parameters, row counts, metrics, feature layout and promotion flag.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from souk.operators import encoding, metrics
from souk.operators.split import balanced_class_weights, stratified_split
from souk.plans import demand
from souk.plans.features import Features
from souk.session import snapshot

DELIVERY_NUMERIC = ["month", "day_of_week", "is_weekend", "seller_customer_distance_km",
                    "order_price", "order_freight_value", "item_count", "order_total_payment_value",
                    "payment_methods_count", "max_installments"]
CLASSIFIER_CATEGORICAL = ["customer_state", "seller_state", "product_category_name_en"]


@dataclass(frozen=True)
class ModelSpec:
    """What a model reads, what it predicts and which metric decides promotion."""

    name: str
    feature_table: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    label: str
    key: str
    metric: str
    higher_is_better: bool
    # request field types for scoring: 'double', 'int', 'boolean' or 'string'
    field_types: dict[str, str] = field(default_factory=dict)


_CLASSIFIER_TYPES = {
    "month": "int", "day_of_week": "int", "is_weekend": "boolean",
    "seller_customer_distance_km": "double", "order_price": "double",
    "order_freight_value": "double", "item_count": "int", "order_total_payment_value": "double",
    "payment_methods_count": "int", "max_installments": "int",
    "customer_state": "string", "seller_state": "string", "product_category_name_en": "string",
}

DELIVERY_DELAY = ModelSpec(
    "delivery_delay_classifier", "ml_delivery_delay_features", tuple(DELIVERY_NUMERIC),
    tuple(CLASSIFIER_CATEGORICAL), "is_late", "order_id", "roc_auc", True, _CLASSIFIER_TYPES)

REVIEW_NEGATIVE = ModelSpec(
    "review_negative_classifier", "ml_review_features",
    tuple(DELIVERY_NUMERIC + ["delivery_days", "delivery_delta_days", "was_late"]),
    tuple(CLASSIFIER_CATEGORICAL), "is_negative_review", "order_id", "roc_auc", True,
    {**_CLASSIFIER_TYPES, "delivery_days": "double", "delivery_delta_days": "double",
     "was_late": "int"})

WEEKLY_DEMAND = ModelSpec(
    "weekly_demand_forecaster", "demand_lag_features",
    ("lag_1", "lag_2", "lag_3", "lag_4", "rolling_mean_4", "month", "week_of_year"),
    ("product_category_name_en",), "items_sold", "week_start", "wape", False,
    {"lag_1": "double", "lag_2": "double", "lag_3": "double", "lag_4": "double",
     "rolling_mean_4": "double", "month": "int", "week_of_year": "int",
     "product_category_name_en": "string"})

MODELS = {m.name: m for m in (DELIVERY_DELAY, REVIEW_NEGATIVE, WEEKLY_DEMAND)}

FOREST_PARAMS = dict(numTrees=200, maxDepth=12, minInstancesPerNode=5,
                     featureSubsetStrategy="sqrt", seed=42)
BOOSTING_PARAMS = dict(maxIter=300, maxDepth=4, stepSize=0.05, seed=42)
# Execution settings that leave the fitted trees unchanged: more tree nodes per
# pass over the data (fewer passes for 200 deep trees) and cached node ids for
# the forest; for boosting, lineage cut every 30 rounds instead of every 10.
FOREST_EXECUTION = dict(cacheNodeIds=True)
BOOSTING_EXECUTION = dict(checkpointInterval=30)
# Weekly demand rows number categories x weeks, whatever the order volume, so
# boosting runs on few partitions and its 300 sequential rounds schedule few tasks.
DEMAND_ROWS_PER_PARTITION = 50_000
SPLIT_SEED = 42
TEST_FRACTION = 0.2


# --- preparation -------------------------------------------------------------

def model_columns(spec: ModelSpec) -> list[str]:
    return [*spec.numeric, *spec.categorical, spec.label]


def complete_rows(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Rows with every feature and the label present; nothing is imputed."""
    return df.dropna(subset=model_columns(spec))


def incomplete_rows_report(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """One row: the feature table, its rows, rows missing a feature or label, share."""
    missing = F.greatest(*[F.col(c).isNull() for c in model_columns(spec)])
    agg = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(missing).alias("incomplete_rows"))
    return agg.select(F.lit(spec.feature_table).alias("feature_table"), "rows", "incomplete_rows",
                      F.when(F.col("rows") > 0, F.col("incomplete_rows") / F.col("rows"))
                      .alias("incomplete_share"))


def model_vocabulary(df: DataFrame, spec: ModelSpec) -> DataFrame:
    v = encoding.vocabulary(df, spec.categorical)
    return v.select(F.lit(spec.name).alias("model_name"), *v.columns)


def training_frames(feats: Features) -> dict[str, DataFrame]:
    """The complete training rows of each model, before any split."""
    lag = demand.demand_lag_features(
        demand.dense_weekly_demand(feats.ml_weekly_demand_features))
    return {
        DELIVERY_DELAY.name: complete_rows(feats.ml_delivery_delay_features, DELIVERY_DELAY),
        REVIEW_NEGATIVE.name: complete_rows(feats.ml_review_features, REVIEW_NEGATIVE),
        WEEKLY_DEMAND.name: lag,
    }


def assemble(df: DataFrame, spec: ModelSpec, levels: list[tuple[str, str]],
             keep: list[str]) -> DataFrame:
    """Feature columns in the stored layout, assembled into one vector column."""
    cols = encoding.feature_columns(spec.numeric, spec.categorical, levels)
    names = encoding.feature_layout(spec.numeric, spec.categorical, levels)
    wide = df.select(*keep, *cols)
    return VectorAssembler(inputCols=names, outputCol="features",
                           handleInvalid="keep").transform(wide).select(*keep, "features")


# --- registry ------------------------------------------------------------------

RUNS_SCHEMA = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("feature_columns", T.ArrayType(T.StringType())),
    T.StructField("vocabulary", T.ArrayType(T.StructType([
        T.StructField("column_name", T.StringType()), T.StructField("level", T.StringType())]))),
    T.StructField("model_path", T.StringType()),
    T.StructField("promoted", T.BooleanType()),
])


class Registry:
    """Model versions in a runs table under one folder; the champion of a
    model is its latest promoted version. One writer at a time is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.runs_path = f"{self.root}/runs"

    def runs(self) -> DataFrame:
        try:
            return self.spark.read.schema(RUNS_SCHEMA).parquet(self.runs_path)
        except Exception as exc:  # no run logged yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], RUNS_SCHEMA)
            raise

    def next_version(self, model_name: str) -> int:
        v = self.runs().where(F.col("model_name") == model_name).agg(F.max("version")).first()[0]
        return (v or 0) + 1

    def champion(self, model_name: str):
        """The champion's run row, or None."""
        rows = (self.runs().where((F.col("model_name") == model_name) & F.col("promoted"))
                .orderBy(F.desc("version")).limit(1).collect())
        return rows[0] if rows else None

    def should_promote(self, spec: ModelSpec, value: float | None) -> bool:
        """Promote when there is no champion, the champion has no usable
        metric, or the new metric is strictly better. A NaN or missing new
        metric never wins against a champion that has one."""
        champ = self.champion(spec.name)
        old = None if champ is None else (champ.metrics or {}).get(spec.metric)
        if old is None or old != old:
            return True
        if value is None or value != value:
            return False
        return value > old if spec.higher_is_better else value < old

    def log_run(self, row: dict) -> None:
        self.spark.createDataFrame([row], RUNS_SCHEMA).write.mode("append").parquet(self.runs_path)

    def model_path(self, model_name: str, version: int) -> str:
        return f"{self.root}/models/{model_name}/v{version}"


def load_model(spec: ModelSpec, path: str):
    cls = GBTRegressionModel if spec.name == WEEKLY_DEMAND.name else \
        RandomForestClassificationModel
    return cls.load(path)


# --- training ------------------------------------------------------------------

def _memory_mb(text: str) -> int:
    units = {"k": 1 / 1024, "m": 1, "g": 1024, "t": 1024 * 1024}
    text = text.strip().lower().rstrip("b")
    if text and text[-1] in units:
        return int(float(text[:-1]) * units[text[-1]])
    return int(text) // (1024 * 1024)


def _aggregation_memory_mb(spark: SparkSession) -> int:
    """Histogram memory per pass for the forest: half an executor's heap,
    between MLlib's default of 256 MB and 1 GB. More memory means more tree
    nodes per pass over the data and so fewer passes; the trees are the same
    either way."""
    conf = spark.sparkContext.getConf()
    local = spark.sparkContext.master.startswith("local")
    heap = conf.get("spark.driver.memory" if local else "spark.executor.memory", "1g")
    return max(256, min(1024, _memory_mb(heap) // 2))


def _dealt(df: DataFrame, parts: int, *keys: str) -> DataFrame:
    """The rows in `parts` partitions, in an order that later runs repeat, held for the passes of a training.

    Each pass shuffles statistics of every tree node once per partition, so there are only as many as keep the cores busy. The rows
    are shuffled, since merged partitions would add up the memory of all sorts before them in one task.
    """
    return df.repartition(parts, *keys).sortWithinPartitions(*keys).persist()


def _levels_from(vocab: DataFrame) -> list[tuple[str, str]]:
    return encoding.vocabulary_levels(vocab)


def train_classifier(spark: SparkSession, rows: DataFrame, spec: ModelSpec, registry: Registry,
                     forest_params: dict | None = None,
                     all_rows: DataFrame | None = None) -> DataFrame:
    """Fit, evaluate on a stratified hold-out, log a version and maybe promote.

    `rows` are the complete rows; when the whole feature table is passed as
    `all_rows`, the count and share of rows dropped for a missing feature or
    label are logged with the run.
    """
    params = {**FOREST_PARAMS, **(forest_params or {})}
    dropped = {}
    if all_rows is not None:
        report = incomplete_rows_report(all_rows, spec).first()
        dropped = {"dropped_rows": float(report["incomplete_rows"]),
                   "dropped_share": report["incomplete_share"]}
    levels = _levels_from(encoding.vocabulary(rows, spec.categorical))
    split = stratified_split(rows, spec.label, spec.key, TEST_FRACTION, SPLIT_SEED)
    data = _dealt(assemble(split, spec, levels, [spec.key, spec.label, "split"]), spark.sparkContext.defaultParallelism, spec.key)
    train = data.where(F.col("split") == "train")
    if train.isEmpty():
        data.unpersist()
        raise ValueError(f"no complete training rows for {spec.name}")
    weights = balanced_class_weights(train, spec.label)
    train_w = train.join(F.broadcast(weights.select(spec.label, "weight")), spec.label)
    execution = {"maxMemoryInMB": _aggregation_memory_mb(spark), **FOREST_EXECUTION}
    model_params = {k: v for k, v in params.items() if k not in execution}
    execution.update({k: v for k, v in params.items() if k in execution})
    forest = RandomForestClassifier(featuresCol="features", labelCol=spec.label,
                                    weightCol="weight", **model_params, **execution)
    model = forest.fit(train_w.withColumn(spec.label, F.col(spec.label).cast("double")))
    test = data.where(F.col("split") == "test")
    scored = model.transform(test).select(
        F.col(spec.label).alias("label"), F.col("prediction"),
        vector_to_array("probability")[1].alias("score")).persist()  # all trees are asked once, not for every metric
    m = metrics.classification_metrics(scored).first()
    auc = metrics.roc_auc(scored).first()["auc"]
    counts = data.groupBy("split").count().collect()
    n = {r["split"]: r["count"] for r in counts}
    scored.unpersist()
    data.unpersist()
    version = registry.next_version(spec.name)
    path = registry.model_path(spec.name, version)
    model.write().overwrite().save(path)
    promoted = registry.should_promote(spec, auc)
    names = encoding.feature_layout(spec.numeric, spec.categorical, levels)
    values = {"accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"],
              "f1": m["f1"], "roc_auc": auc, **dropped}
    registry.log_run(dict(
        model_name=spec.name, version=version, created_at=dt.datetime.now(),
        params={k: str(v) for k, v in params.items()}, metrics=values,
        train_rows=n.get("train", 0), test_rows=n.get("test", 0), feature_columns=names,
        vocabulary=[{"column_name": c, "level": lv} for c, lv in levels], model_path=path,
        promoted=promoted))
    return spark.createDataFrame(
        [(spec.name, version, n.get("train", 0), n.get("test", 0), m["accuracy"],
          m["precision"], m["recall"], m["f1"], auc, promoted)],
        "model_name string, version int, train_rows bigint, test_rows bigint, accuracy double, "
        "precision double, recall double, f1 double, roc_auc double, promoted boolean")


def train_forecaster(spark: SparkSession, lagged: DataFrame, registry: Registry,
                     boosting_params: dict | None = None) -> DataFrame:
    """Fit boosted trees on the train weeks, evaluate on the last eight weeks."""
    spec = WEEKLY_DEMAND
    params = {**BOOSTING_PARAMS, **(boosting_params or {})}
    levels = _levels_from(encoding.vocabulary(lagged, spec.categorical))
    split = demand.demand_time_split(lagged)
    parts = max(1, min(lagged.sparkSession.sparkContext.defaultParallelism,
                       -(-lagged.count() // DEMAND_ROWS_PER_PARTITION)))
    data = _dealt(assemble(split, spec, levels, ["week_start", "product_category_name_en", "items_sold", "split"]),
                  parts, "week_start", "product_category_name_en")
    train = data.where(F.col("split") == "train") \
        .withColumn("items_sold", F.col("items_sold").cast("double"))
    if train.isEmpty():
        data.unpersist()
        raise ValueError("no training weeks: no category reaches the demand volume minimum")
    gbt = GBTRegressor(featuresCol="features", labelCol="items_sold", **params,
                       **BOOSTING_EXECUTION)
    model = gbt.fit(train)
    test = data.where(F.col("split") == "test")
    scored = model.transform(test).select(
        F.col("items_sold").alias("actual"), F.greatest(F.col("prediction"), F.lit(0.0))
        .alias("forecast"))
    m = metrics.forecast_metrics(scored).first()
    counts = {r["split"]: r["count"] for r in data.groupBy("split").count().collect()}
    data.unpersist()
    version = registry.next_version(spec.name)
    path = registry.model_path(spec.name, version)
    model.write().overwrite().save(path)
    promoted = registry.should_promote(spec, m["wape"])
    names = encoding.feature_layout(spec.numeric, spec.categorical, levels)
    registry.log_run(dict(
        model_name=spec.name, version=version, created_at=dt.datetime.now(),
        params={k: str(v) for k, v in params.items()},
        metrics={"mae": m["mae"], "rmse": m["rmse"], "wape": m["wape"]},
        train_rows=counts.get("train", 0), test_rows=counts.get("test", 0),
        feature_columns=names, vocabulary=[{"column_name": c, "level": lv} for c, lv in levels],
        model_path=path, promoted=promoted))
    return spark.createDataFrame(
        [(spec.name, version, counts.get("train", 0), counts.get("test", 0), m["mae"], m["rmse"],
          m["wape"], promoted)],
        "model_name string, version int, train_rows bigint, test_rows bigint, mae double, "
        "rmse double, wape double, promoted boolean")


def feature_importances(spark: SparkSession, registry: Registry, top: int = 15) -> DataFrame:
    """The largest impurity importances of each model's champion, by feature name."""
    rows = []
    for spec in MODELS.values():
        champ = registry.champion(spec.name)
        if champ is None:
            continue
        model = load_model(spec, champ.model_path)
        imp = model.featureImportances.toArray()
        pairs = sorted(zip(champ.feature_columns, imp), key=lambda p: (-p[1], p[0]))[:top]
        rows += [(spec.name, champ.version, i + 1, n, float(v)) for i, (n, v) in enumerate(pairs)]
    return spark.createDataFrame(
        rows, "model_name string, version int, rank int, feature string, importance double")


# --- champion predictions ----------------------------------------------------------

def champion_levels(champ) -> list[tuple[str, str]]:
    return [(v["column_name"], v["level"]) for v in champ.vocabulary]


class Champion:
    """A model's champion version, loaded once."""

    def __init__(self, registry: Registry, spec: ModelSpec):
        run = registry.champion(spec.name)
        if run is None:
            raise RuntimeError(f"no champion version of {spec.name}")
        self.spec, self.version, self.levels = spec, run.version, champion_levels(run)
        self.model = load_model(spec, run.model_path)

    def predict(self, df: DataFrame, keep: list[str]) -> DataFrame:
        """`keep` columns plus `prediction` (clipped at 0 for the forecaster) and,
        for classifiers, `score` (probability of class 1)."""
        out = self.model.transform(assemble(df, self.spec, self.levels, keep))
        if self.spec.metric == "wape":
            return out.select(*keep, F.greatest(F.col("prediction"), F.lit(0.0)).alias("prediction"))
        return out.select(*keep, "prediction", vector_to_array("probability")[1].alias("score"))


def predict_with_champion(df: DataFrame, spec: ModelSpec, registry: Registry,
                          keep: list[str]) -> DataFrame:
    """Predictions of the model's current champion, see `Champion.predict`."""
    return Champion(registry, spec).predict(df, keep)


def top_category_backtest(lagged: DataFrame, registry: Registry) -> DataFrame:
    """Actual against champion-predicted weekly sales over the test weeks of
    the category that sold most across all lag rows (ties to the smaller name)."""
    split = demand.demand_time_split(lagged)
    top = (lagged.groupBy("product_category_name_en").agg(F.sum("items_sold").alias("_t"))
           .orderBy(F.desc("_t"), "product_category_name_en").limit(1)
           .select("product_category_name_en"))
    rows = split.where(F.col("split") == "test").join(top, "product_category_name_en",
                                                      "left_semi")
    pred = predict_with_champion(rows, WEEKLY_DEMAND, registry,
                                 ["week_start", "product_category_name_en", "items_sold"])
    return pred.select("week_start", "product_category_name_en",
                       F.col("items_sold").cast("bigint").alias("actual"),
                       F.col("prediction").alias("predicted")).orderBy("week_start")


def score_split_with_champion(rows: DataFrame, spec: ModelSpec, registry: Registry):
    """(baseline, current): the training and test rows of the model's own split, each with the champion's
    hard `prediction`, its `score` (probability of class 1), `model_version` and the `label`."""
    split = stratified_split(rows, spec.label, spec.key, TEST_FRACTION, SPLIT_SEED)
    champion = Champion(registry, spec)
    # whole rows travel through the model, so predictions need no join back to them
    scored = champion.predict(split.withColumn("_row", F.struct(*split.columns)), ["_row"])
    full = snapshot(scored.select("_row.*", F.col("prediction").cast("int").alias("prediction"), "score",
                                  F.lit(champion.version).alias("model_version"), F.col(f"_row.{spec.label}").cast("int").alias("label")))
    return (full.where(F.col("split") == "train").drop("split"),
            full.where(F.col("split") == "test").drop("split"))


def current_champions(spark: SparkSession, registry: Registry) -> DataFrame:
    """Each model's champion: version, metric, feature layout and saved model."""
    rows = []
    for spec in MODELS.values():
        champ = registry.champion(spec.name)
        if champ is None:
            continue
        rows.append((spec.name, champ.version, spec.metric,
                     (champ.metrics or {}).get(spec.metric), list(champ.feature_columns),
                     champ.model_path))
    return spark.createDataFrame(
        rows, "model_name string, version int, metric string, metric_value double, "
              "feature_columns array<string>, model_path string")
