"""End-to-end behaviour of loads, data tests, the model registry, batch and
stream scoring, and the schema catalog."""

import os

import pytest

from souk import jobs
from souk.operators import metrics
from souk.plans import cleaning, modeling
from souk.plans.features import Features
from souk.plans.warehouse import Warehouse
from souk.sources.raw import SHOP_TABLES, RAW_SCHEMAS, RawTables


@pytest.fixture(scope="module")
def dirty_dir(spark, sf0001, tmp_path_factory):
    """sf0.001 tables plus made-up faulty rows, one per constraint kind."""
    out = tmp_path_factory.mktemp("dirty")
    raw = RawTables(spark, sf0001)
    order = raw["market_orders"].limit(1).collect()[0]
    extra = {
        "order_reviews": [("r" * 32, order.order_id, 9, None, None, "2023-01-01 00:00:00", None, 10**9),
                          ("t" * 32, order.order_id, 4, "x" * 300, None, "2023-01-01 00:00:00", None, 10**9 + 1)],
        "order_items": [("f" * 32, 1, "p", "s", "2023-01-01 00:00:00", 1.0, 1.0)],
        "market_orders": [(order.order_id, order.customer_id, "delivered", "2023-01-01 00:00:00",
                           None, None, "0000-00-00 00:00:00", "2023-01-10 00:00:00")],
        "sellers": [("s" * 40, "01000", "city", "SP")],
    }
    for name in SHOP_TABLES:
        df = raw[name]
        if name in extra:
            df = df.unionByName(spark.createDataFrame(extra[name], RAW_SCHEMAS[name]))
        df.coalesce(1).write.parquet(str(out / f"{name}.parquet"))
        # Spark writes a folder; the readers take <name>.parquet either way
    return str(out)


def test_violations_count_each_rule(spark, dirty_dir):
    got = {(r.source_table, r.rule): r.failing_rows
           for r in cleaning.source_constraint_violations(RawTables(spark, dirty_dir)).collect()}
    assert got[("order_reviews", "score_range")] == 1
    assert got[("order_reviews", "max_length:review_comment_title")] == 1
    assert got[("order_items", "missing_parent:order_id")] == 1
    assert got[("sellers", "max_length:seller_id")] == 1
    assert got[("market_orders", "duplicate_key")] == 2
    unparseable = cleaning.unparseable_time_values(RawTables(spark, dirty_dir)).collect()
    assert [(r.column_name, r.raw_value, r.rows) for r in unparseable] == \
        [("order_delivered_customer_date", "0000-00-00 00:00:00", 1)]


def test_promotion_rule(spark, tmp_path):
    reg = modeling.Registry(spark, str(tmp_path))
    promoted = []
    for version, auc in enumerate([0.7, 0.7, 0.6, 0.8], start=1):
        ok = reg.should_promote(modeling.DELIVERY_DELAY, auc)
        promoted.append(ok)
        reg.log_run(dict(model_name="delivery_delay_classifier", version=version, created_at=None,
                         params={}, metrics={"roc_auc": auc}, train_rows=0, test_rows=0,
                         feature_columns=[], vocabulary=[], model_path="", promoted=ok))
    assert promoted == [True, False, False, True]
    assert reg.champion("delivery_delay_classifier").version == 4
    assert reg.next_version("delivery_delay_classifier") == 5


@pytest.fixture(scope="module")
def small_registry(spark, sf0001, sf001, tmp_path_factory):
    """Champions with few, shallow trees, for speed."""
    reg = modeling.Registry(spark, str(tmp_path_factory.mktemp("registry")))
    frames = modeling.training_frames(Features(Warehouse.from_dir(spark, sf0001)))
    # no category of the smallest tables reaches the demand volume minimum
    demand_rows = modeling.training_frames(Features(Warehouse.from_dir(spark, sf001)))
    small = {"numTrees": 5, "maxDepth": 4}
    modeling.train_classifier(spark, frames["delivery_delay_classifier"], modeling.DELIVERY_DELAY,
                              reg, small).collect()
    modeling.train_classifier(spark, frames["review_negative_classifier"], modeling.REVIEW_NEGATIVE,
                              reg, small).collect()
    modeling.train_forecaster(spark, demand_rows["weekly_demand_forecaster"], reg,
                              {"maxIter": 5}).collect()
    return reg


def test_training_rows_come_in_few_partitions_without_merged_sorts(spark, monkeypatch, tmp_path):
    class Seen(Exception):
        pass

    def fit(self, rows):
        raise Seen(rows.rdd.getNumPartitions(), rows._jdf.queryExecution().toString())

    monkeypatch.setattr(modeling.RandomForestClassifier, "fit", fit)
    monkeypatch.setattr(modeling.GBTRegressor, "fit", fit)
    monkeypatch.setattr(modeling, "DEMAND_ROWS_PER_PARTITION", 100)
    reg = modeling.Registry(spark, str(tmp_path))
    spec = modeling.DELIVERY_DELAY
    values = {"string": "'a'", "boolean": "true", "int": "id % 7", "double": "id % 7"}
    orders = spark.range(400).selectExpr("cast(id as string) order_id", "int(id % 3 = 0) is_late",
                                         *[f"cast({values[kind]} as {kind}) {name}" for name, kind in spec.field_types.items()])
    weeks = spark.range(150).selectExpr("date_add(date'2024-01-01', int(7 * id)) week_start", "id % 9 items_sold",
                                        *[f"cast({values[kind]} as {kind}) {name}" for name, kind in modeling.WEEKLY_DEMAND.field_types.items()])
    with pytest.raises(Seen) as forest:
        modeling.train_classifier(spark, orders, spec, reg)
    with pytest.raises(Seen) as boosting:
        modeling.train_forecaster(spark, weeks, reg)
    assert forest.value.args[0] <= spark.sparkContext.defaultParallelism
    assert boosting.value.args[0] == 2
    assert "Coalesce " not in forest.value.args[1] + boosting.value.args[1]


def test_saved_model_scores_like_the_fitted_one(spark, sf0001, small_registry):
    spec = modeling.DELIVERY_DELAY
    rows = modeling.training_frames(Features(Warehouse.from_dir(spark, sf0001)))[spec.name]
    _, test = modeling.score_split_with_champion(rows, spec, small_registry)
    logged = small_registry.champion(spec.name)
    assert metrics.roc_auc(test).first()["auc"] == pytest.approx(logged.metrics["roc_auc"])
    assert test.count() == logged.test_rows


def test_catalog_chunks_and_context(spark, sf001):
    cat = jobs.build_schema_catalog(spark, sf001).collect()
    assert sorted(r.table_name for r in cat) == sorted(
        ["dim_customer", "dim_seller", "dim_product", "dim_geography", "dim_date", "fact_orders"])
    seller = next(r for r in cat if r.table_name == "dim_seller")
    lines = seller.text_chunk.split("\n")
    assert lines[0] == "Table: analytics.dim_seller"
    assert lines[1] == "Description: One row per seller id; rebuilt in full each day."
    assert lines[2] == "Columns:"
    assert lines[3] == "  - seller_id (string)"
    assert lines[4] == "  - zip_code_prefix (string) -- The zip code prefix of the row, as loaded from the shop exports."
    assert not seller.text_chunk.endswith("\n")
    assert all(c.name != "seller_rating" for c in seller.columns)
    geo = next(r for r in cat if r.table_name == "dim_geography")
    assert geo.text_chunk.split("\n")[1] == "Description: (no description)"
    chunks = {r.table_name: r.text_chunk for r in cat}
    for r in jobs.retrieval_context(spark, sf001).collect():
        parts = r.context.split("\n\nTable: ")
        assert len(parts) == 6
        assert sorted(chunks.values()) == sorted([parts[0]] + ["Table: " + p for p in parts[1:]])
