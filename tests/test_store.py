"""Stored tables are reused for unchanged inputs and rebuilt, beside the old
ones, when the inputs change."""

import os

from souk.plans.store import TableStore


def test_store_reuses_and_rebuilds(spark, tmp_path):
    data = tmp_path / "data"
    spark.range(5).write.parquet(str(data / "t.parquet"))
    root = str(tmp_path / "store")
    calls = []

    def build(n):
        def run():
            calls.append(n)
            return spark.range(n)
        return run

    inputs = [str(data / "t.parquet")]
    first = TableStore.for_inputs(spark, root, inputs)
    assert first.get("x", build(3)).count() == 3
    again = TableStore.for_inputs(spark, root, inputs)
    assert again.key == first.key
    assert again.get("x", build(7)).count() == 3  # stored table reused
    assert calls == [3]
    spark.range(9).write.mode("append").parquet(str(data / "t.parquet"))
    changed = TableStore.for_inputs(spark, root, inputs)
    assert changed.key != first.key
    assert changed.get("x", build(7)).count() == 7
    assert sorted(os.listdir(tmp_path / "store" / "x")) == sorted([first.key, changed.key])
