"""Visits of users, kept up to date while their events stream in.

A visit is a series of events of one user without a pause of more than 30 minutes.
Events may come in any order and however late: one can lengthen a visit already
reported or join two into one. So no watermark closes a visit, and every
micro-batch publishes the visits as they stand, as a new version beside
the older ones. State and progress lie in the checkpoint, so a stream that is
stopped and started again goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string"
PAUSE = "30 minutes"  # an event right at its end still belongs to the visit


def event_stream(spark: SparkSession, path: str, files_per_batch: int = 1000) -> DataFrame:
    return spark.readStream.schema(EVENT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def group_visits(events: DataFrame) -> DataFrame:
    """One row per visit with its first and last event, events and purchases. Copies of an event count once; rows without user or time don't count."""
    known = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull())
    purchase = F.when(F.col("event_type") == "purchase", F.col("event_id"))
    return (known.groupBy("user_id", F.session_window("ts", PAUSE).alias("visit"))
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"),
                 F.size(F.collect_set("event_id")).cast("bigint").alias("events"),
                 F.size(F.collect_set(purchase)).cast("bigint").alias("purchases"))
            .select("user_id", "visit_start", "visit_end", "events", "purchases"))


def start_visit_stream(events: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Take all events that are there, then stop."""
    def publish(visits: DataFrame, batch: int) -> None:
        visits.write.mode("overwrite").parquet(f"{output_path}/version={batch}")  # a batch that runs again replaces what it wrote

    return (group_visits(events).writeStream.outputMode("complete").option("checkpointLocation", checkpoint_path)
            .trigger(availableNow=True).foreachBatch(publish).start())


def latest_visits(spark: SparkSession, output_path: str) -> DataFrame:
    """The visits as the last micro-batch left them."""
    versions = spark.read.parquet(output_path)
    return versions.where(F.col("version") == versions.agg(F.max("version")).first()[0]).drop("version")
