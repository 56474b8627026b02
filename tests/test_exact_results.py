"""Small cases worked by hand where rounding, odd text or an empty side decides the result."""

from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from souk.functions.columns import mean_half_up, parse_time
from souk.operators.ordered import prefix_totals
from souk.operators.sketches import approx_numeric_drift
from souk.plans.adhoc_sql import run_readonly
from souk.sources.raw import dataset_tag


def test_means_are_rounded_once(spark):
    rows = spark.createDataFrame([(204999999, 100000000), (5, 2), (-5, 2), (0, 0)], "total long, n long")
    found = [r[0] for r in rows.select(mean_half_up(F.col("total"), F.col("n"), 1)).collect()]
    assert found == [Decimal("0.2"), Decimal("0.3"), Decimal("-0.3"), None]


def test_running_totals_do_not_depend_on_the_number_of_buckets(spark):
    values = [(i % 2, (i * 37) % 101 / 7, i) for i in range(101)]
    rows = spark.createDataFrame(values, "g int, v double, n long")
    expected = sorted((g, v, sum(m for h, w, m in values if h == g and w < v),
                       min((w for h, w, _ in values if h == g and w > v), default=None)) for g, v, _ in values)
    for buckets in (None, 1, 7, 64):
        found = prefix_totals(rows, ["g"], "v", ["n"], buckets=buckets, next_value=True)
        assert sorted(map(tuple, found.select("g", "v", "n_before", "next_v").collect())) == expected


def test_time_text_with_a_line_break_is_refused(spark):
    rows = spark.createDataFrame([("2023-01-05 10:11:12\n",), ("2023-01-05 10:11:12",)], "t string")
    assert [r[0] is None for r in rows.select(parse_time("t")).collect()] == [True, False]


def test_ad_hoc_rows_are_complete(spark, tmp_path):
    statements = [(1, "select 1 as a, null as b limit 5"), (2, "select 1 as a, 2 as a"), (3, "select 1 as a, null as b limit 5"),
                  (4, "select id from range(500) limit 300"), (5, "select 1 as id, 2 as ID"), (6, "select 1 as a, 2 as a, 3 as a_1")]
    asked = spark.createDataFrame([(i, sql, True) for i, sql in statements], "query_id long, safe_sql string, accepted boolean")
    status = {r.query_id: r for r in run_readonly(spark, asked, str(tmp_path), time_limit=60).collect()}
    assert {r.status for r in status.values()} == {"ok"} and status[3].answer_id == 1
    rows = spark.read.parquet(str(tmp_path))
    assert rows.where("query_id = 1").first().row_json == '{"a":1,"b":null}'
    assert rows.where("query_id = 2").first().row_json == '{"a_1":1,"a_2":2}'
    assert rows.where("query_id = 5").first().row_json == '{"id_1":1,"ID_2":2}'
    assert rows.where("query_id = 6").first().row_json == '{"a_2":1,"a_3":2,"a_1":3}'
    assert rows.where("query_id = 4").agg(F.count("*"), F.max("row_number")).first()[:] == (300, 300)


def test_a_uri_keeps_its_folder_name_anywhere(monkeypatch, tmp_path):
    before = dataset_tag("s3a://shop/data")
    monkeypatch.chdir(tmp_path)
    assert dataset_tag("s3a://shop/data/") == before
