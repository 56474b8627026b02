"""Session helpers: the shared folder for written tables, models and checkpoints."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by `spark.checkpoint.dir`.

    Written tables, model versions and stream checkpoints live under it, so
    every executor (and a restarted driver) sees them. There is no local
    fallback: a job that must write refuses to run without the setting.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for outputs")
    return root.rstrip("/")


def has_shared_root(spark: SparkSession) -> bool:
    return bool(spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir())


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "souk", *[p.strip("/") for p in parts]])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point SparkContext checkpoints at the shared folder if not already set."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_path(spark, "checkpoints"))


def snapshot(df):
    """Materialise `df` as a reliable checkpoint in the shared folder.

    Used where one result feeds many branches (drift over a dozen columns,
    model monitoring): the branches then read the snapshot instead of
    re-planning and re-running the whole lineage, and a lost executor
    re-reads the snapshot rather than recomputing from the raw tables.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
