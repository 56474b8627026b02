"""State before a moment, and visits on a stream, against plain searches over made-up rows."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from souk import jobs
from souk.operators.timeline import state_before
from souk.streaming import visits

START = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def changes():
    rng = random.Random(7)
    rows = [(rng.choice(["a", "a", "a", "b", None]), START + dt.timedelta(hours=rng.randint(0, 200)), rng.randint(-3, 3), rng.randint(0, 9)) for _ in range(400)]
    return [*rows, ("a", None, 5, 5), ("a", START, None, None)]


def test_state_equals_a_search_over_all_earlier_changes(spark, changes):
    rng = random.Random(8)
    asked = [(i, rng.choice(["a", "b", "c", None]), START + dt.timedelta(hours=rng.randint(-5, 230))) for i in range(150)]
    asked += [(150, "a", None), (1, asked[1][1], asked[1][2])]
    moments = spark.createDataFrame(asked, "id int, key string, at timestamp_ntz")
    table = spark.createDataFrame(changes, "key string, at timestamp_ntz, n int, score int").withColumn("last", F.struct("at", "score"))
    found = state_before(moments, table, "key", "at", ["n"], "last").collect()

    def expected(key, at):
        earlier = [(time, score, n or 0) for k, time, n, score in changes if k is not None and k == key and time is not None and at is not None and time < at]
        return sum(n for _, _, n in earlier), max(((time, -1 if score is None else score) for time, score, _ in earlier), default=None)

    assert len(found) == len(asked)
    for row in found:
        last = row.last and (row.last.at, -1 if row.last.score is None else row.last.score)
        assert (row.n, last) == expected(row.key, row.at)


def plain_visits(events):
    found, users = [], {}
    for event, at, user, kind in events:
        if at is not None and user is not None:
            users.setdefault(user, []).append((at, event, kind))
    for user, rows in users.items():
        rows.sort(key=lambda row: row[0])
        parts = [[rows[0]]]
        for before, row in zip(rows, rows[1:]):
            if row[0] - before[0] > dt.timedelta(minutes=30):
                parts.append([])
            parts[-1].append(row)
        found += [(user, p[0][0], p[-1][0], len({e for _, e, _ in p if e is not None}), len({e for _, e, k in p if k == "purchase"})) for p in parts]
    return sorted(found)


def test_visits_survive_late_rows_and_a_restart(spark, tmp_path):
    rng = random.Random(9)
    events = [(i, START + dt.timedelta(minutes=10 * rng.randint(0, 150)), rng.choice([1, 1, 2, 3]), rng.choice(["view", "purchase", None])) for i in range(120)]
    events += [events[3], (200, None, 1, "view"), (201, START, None, "view"), (202, START + dt.timedelta(minutes=30, microseconds=1), 9, "view"),
               (203, START, 9, "purchase"), (204, START + dt.timedelta(days=2), 8, "view"), (205, START + dt.timedelta(days=2, minutes=30), 8, "Purchase")]
    rng.shuffle(events)
    source, output, checkpoint = (f"{tmp_path}/{name}" for name in ("events", "visits", "checkpoint"))
    edges = [0, 40, 90, len(events), len(events)]  # the stream stops after each part; the last start finds nothing new
    for done, arrived in zip(edges, edges[1:]):
        if done < arrived:
            spark.createDataFrame(events[done:arrived], visits.EVENT_SCHEMA).coalesce(2).write.mode("append").parquet(source)
        visits.start_visit_stream(visits.event_stream(spark, source, files_per_batch=1), output, checkpoint).awaitTermination()
        assert sorted(tuple(row) for row in visits.latest_visits(spark, output).collect()) == plain_visits(events[:arrived])


def test_visits_of_a_table_that_is_one_file_or_a_folder(spark, tmp_path):
    events = [(1, START, 1, "view"), (2, START + dt.timedelta(minutes=5), 1, "purchase"), (3, START + dt.timedelta(hours=2), 1, "view")]
    for name in ("file", "folder"):
        table = tmp_path / name / "events.parquet"
        spark.createDataFrame(events, visits.EVENT_SCHEMA).coalesce(1).write.parquet(str(table if name == "folder" else tmp_path / "written"))
        if name == "file":
            table.parent.mkdir()
            table.write_bytes(next((tmp_path / "written").glob("*.parquet")).read_bytes())
        found = jobs.stream_visit_sessions(spark, str(tmp_path / name))
        assert sorted(tuple(row) for row in found.collect()) == plain_visits(events)
