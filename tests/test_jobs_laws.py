"""Laws of registered jobs on the real tables, and guarded ad hoc execution."""

import math

from pyspark.sql import functions as F

from souk import jobs
from souk.plans import adhoc_sql, modeling


def test_numbered_geolocation_keeps_every_row(spark, sf001):
    out = jobs.numbered_geolocation(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/geolocation.parquet")
    n = raw.count()
    ids = out.agg(F.min("geolocation_id"), F.max("geolocation_id"),
                  F.count_distinct("geolocation_id")).collect()[0]
    assert tuple(ids) == (1, n, n)
    cols = ["geolocation_zip_code_prefix", "geolocation_city", "geolocation_state"]
    assert out.select(*cols).exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(out.select(*cols)).count() == 0


def test_stratified_split_sizes_on_delivery_rows(spark, sf001):
    split = jobs.stratified_split(spark, sf001)
    counts = {(r.is_late, r.split): r["count"] for r in split.groupBy("is_late", "split").count().collect()}
    for label in (0, 1):
        n = counts.get((label, "train"), 0) + counts.get((label, "test"), 0)
        assert counts.get((label, "test"), 0) == math.floor(0.2 * n + 0.5)
    assert split.select("order_id").distinct().count() == split.count()


def test_aligned_features_follow_the_layout(spark, sf001):
    aligned = jobs.aligned_request_features(spark, sf001)
    vocab = jobs.one_hot_vocabulary(spark, sf001).where(~F.col("dropped"))
    kept = {r.model_name: r["count"] for r in vocab.groupBy("model_name").count().collect()}
    per_request = aligned.groupBy("request_id", "received_at", "model_name").count().collect()
    for r in per_request:
        spec = modeling.MODELS[r.model_name]
        layout = len(spec.numeric) + kept[r.model_name]
        # exact copies of a request share id and arrival time and repeat their rows
        assert r["count"] % layout == 0 and r["count"] > 0
    ind = aligned.where(~F.col("feature_name").isin(
        [c for s in modeling.MODELS.values() for c in s.numeric]))
    assert ind.where(~F.col("value").isin(0.0, 1.0)).count() == 0


def test_readonly_runner_caps_rows_and_refuses_escapes(spark, tmp_path):
    spark.range(1000).createOrReplaceTempView("numbers")
    # made-up requests: an uncapped scan, a JVM call, a parse error
    requests = spark.createDataFrame(
        [(1, "select id from numbers"), (2, "select reflect('java.lang.System', 'exit', '0')"),
         (3, "select ‘x’ from numbers")], "query_id long, sql_text string")
    screened = adhoc_sql.screen_sql(requests)
    status = {r.query_id: r.status for r in
              adhoc_sql.run_readonly(spark, screened, str(tmp_path / "out")).collect()}
    assert status == {1: "ok", 2: "refused", 3: "error"}
    rows = spark.read.parquet(str(tmp_path / "out")).where("query_id = 1").count()
    assert rows == 200


def test_catalog_ranking_matches_brute_force(spark, sf001):
    import re
    from collections import Counter

    def vec(text):
        return Counter(t.lower() for t in re.findall(r"[^\W_]+", text))

    def cos(a, b):
        dot = sum(v * b.get(k, 0) for k, v in a.items())
        na = math.sqrt(sum(v * v for v in a.values()))
        nb = math.sqrt(sum(v * v for v in b.values()))
        return dot / (na * nb) if na and nb else 0.0

    chunks = {r.table_name: vec(r.text_chunk) for r in jobs.build_schema_catalog(spark, sf001).collect()}
    questions = spark.read.parquet(f"{sf001}/sql_requests.parquet").where("question IS NOT NULL").collect()
    got = {}
    for r in jobs.catalog_top_k(spark, sf001).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.table_name, r.distance)
    assert set(got) == {q.query_id for q in questions}
    for q in questions:
        qv = vec(q.question)
        want = sorted(((2 - 2 * cos(qv, c), t) for t, c in chunks.items()))
        ranked = [got[q.query_id][i] for i in range(1, 7)]
        assert [t for t, _ in ranked] == [t for _, t in want]
        assert all(math.isclose(d, w, abs_tol=1e-9) for (_, d), (w, _) in zip(ranked, want))
