"""Intermediate tables in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from souk.session import shared_path


def stored(df: DataFrame) -> DataFrame:
    """Write `df` as a compressed table and read it back, so that later steps neither repeat it nor lose it with an executor."""
    path = shared_path(df.sparkSession, "tables", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
