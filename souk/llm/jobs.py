"""Corpus jobs: each takes a session and the folder of the input tables and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from souk.llm import decontamination, language_model, languages, licenses, mixing, quality, repeated_passages as passages, secrets, simhash
from souk.llm.url_filter import Rule, judge_urls

# Sites that are taken or left whatever the model says; the longest rule that fits decides.
SITE_RULES = (Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))


def _documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", *columns)


def _held_out(parts: int, held: int) -> Column:
    """Whether a document belongs to the part that no model learns from, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == held, F.lit(False))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, folder))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """What each document shares with the benchmark's items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return decontamination.mark_benchmark_text(_documents(spark, folder), benchmark).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from each document when sources are mixed to their weights."""
    return mixing.mix_sources(_documents(spark, folder, "source")).select("doc_id", "size", "source_size", "target", "taken")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where credentials stand in each document."""
    return secrets.scan_secrets(_documents(spark, folder)).drop("text")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """License notices named in each document."""
    return licenses.label_licenses(_documents(spark, folder)).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of each document; a quarter of the documents is held out from learning."""
    docs = _documents(spark, folder, "lang").withColumn("held_out", _held_out(4, 2))
    model = languages.fit_languages(docs.where(~F.col("held_out")))
    return languages.identify_languages(docs.drop("lang"), model).drop("text")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; a fifth of the documents is held out from learning."""
    docs = _documents(spark, folder).withColumn("held_out", _held_out(5, 0))
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = quality.fit_quality(docs.where(~F.col("held_out")), labels.where(~_held_out(5, 0)))
    return quality.score_quality(docs, model).drop("text")


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document; a tenth of the documents is held out from counting."""
    docs = _documents(spark, folder).withColumn("held_out", _held_out(10, 0))
    model = language_model.fit_model(docs.where(~F.col("held_out")))
    return language_model.score_texts(docs, model).drop("text")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages that earlier documents have."""
    return passages.remove_repeated_passages(_documents(spark, folder)).drop("kept")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is wanted, judged by its address."""
    return judge_urls(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url"), SITE_RULES).drop("url")
