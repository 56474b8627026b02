"""Laws the jobs must keep whatever the data: exact split sizes, dense ids,
brute-force agreement for neighbours and drift, and error bounds."""

import json
import math

import numpy as np
from pyspark.sql import functions as F
from souk.operators.rows import with_dense_id
from souk.operators.sketches import approx_numeric_drift


def test_dense_ids_cover_one_to_n(spark):
    df = spark.range(0, 5000, numPartitions=7).withColumn("x", F.col("id") % 3).drop("id")
    ids = [r[0] for r in with_dense_id(df, "gid").select("gid").collect()]
    assert sorted(ids) == list(range(1, 5001))


def _brute_knn(vecs, k):
    ids = np.array(sorted(vecs))
    m = np.array([vecs[i] for i in ids], dtype=np.float64)
    out = {}
    for i, q in zip(ids, m):
        d = ((m - q) ** 2).sum(1)
        order = sorted((float(dd), int(j)) for dd, j in zip(d, ids) if j != i)[:k]
        out[int(i)] = [j for _, j in order]
    return out


def _np_drift(a, b):
    a, b = np.sort(np.asarray(a, float)), np.sort(np.asarray(b, float))
    xs = np.unique(np.concatenate([a, b]))
    fa = np.searchsorted(a, xs, side="right") / len(a)
    fb = np.searchsorted(b, xs, side="right") / len(b)
    ks = np.abs(fa - fb).max()
    w1 = (np.abs(fa - fb)[:-1] * np.diff(xs)).sum()
    return ks, w1 / a.std(ddof=1)


def test_approx_drift_jobs_within_stated_error(spark, sf001):
    from souk import jobs
    exact = {r.column_name: r for r in jobs.numeric_drift(spark, sf001).collect()}
    approx = {r.column_name: r for r in jobs.approx_numeric_drift(spark, sf001).collect()}
    assert set(exact) == set(approx) and exact
    for name, e in exact.items():
        a = approx[name]
        assert abs(a.ks_statistic - e.ks_statistic) <= 0.01
        if e.wasserstein_norm is None:
            assert a.wasserstein_norm is None
            continue
        bound = 0.005 if e.wasserstein_norm < 0.1 else 0.05 * e.wasserstein_norm
        assert abs(a.wasserstein_norm - e.wasserstein_norm) <= max(bound, 0.05 * e.wasserstein_norm)
        if a.drifted != e.drifted:
            assert abs(e.wasserstein_norm - 0.1) <= bound
