"""Prepare a training corpus: filter, de-duplicate, decontaminate, redact and mix documents.

Each stage takes (spark, docs, folder) and returns a DataFrame; `run` writes the
result of each stage to the shared folder and reads it back as the next one's
documents, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import decontamination, mixing, quality, secrets, simhash
from souk.session import shared_path


def _with_lengths(edited: DataFrame, docs: DataFrame) -> DataFrame:
    """Count the characters of edited texts anew."""
    return edited.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def reject_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut ten or more words in a row of a benchmark item out of the texts; documents that are mostly such text go."""
    return _with_lengths(decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet")), docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark; n_chars follows the text."""
    return _with_lengths(secrets.redact_secrets(docs), docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Append how many words of each document the mix takes; documents that it leaves out go."""
    return mixing.mix_sources(docs).where("taken > 0")


STAGES = [
    ("quality classifier", reject_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", cut_benchmark_text),
    ("secret scan", remove_secrets),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    place = shared_path(spark, "corpus", uuid.uuid4().hex)
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, folder).write.parquet(f"{place}/{number}")
        docs = spark.read.parquet(f"{place}/{number}")
    return docs
