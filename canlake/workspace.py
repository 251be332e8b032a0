"""Helpers for persisting intermediate results to a shared directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from canlake.sources.filesystem import resolve

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folder: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if none is set.

    Only a local session, whose executors share one disk, falls back to a temporary directory.
    """
    sc = spark.sparkContext
    current_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or current_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="canlake-")
    if not current_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the active `scratch` directory, falling back to the checkpoint directory."""
    parent_dir = _scratch_folder.get() or get_checkpoint_dir(spark)
    return f"{parent_dir.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch(spark: SparkSession) -> Iterator[str]:
    """Use a new scratch directory for the block's intermediate tables and delete it on exit.

    Any result that is needed afterwards must be written or checkpointed within the block.
    """
    scratch_dir = new_scratch_path(spark, "scratch")
    token = _scratch_folder.set(scratch_dir)
    try:
        yield scratch_dir
    finally:
        _scratch_folder.reset(token)
        fs, path = resolve(spark, scratch_dir)
        fs.delete(path, True)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the application has already set it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each query in the block instead of waiting for garbage collection.

    A DataFrame defined within the block should not be collected or checkpointed twice.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, cleaning up its shuffle files right after the write.

    Prefer this to `checkpoint` for results as large as the input: Parquet is smaller and supports column pruning.
    """
    spark = rows.sparkSession
    path = new_scratch_path(rows.sparkSession, label)
    with freeing_shuffles(spark):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_and_aggregate(
    rows: DataFrame, agg_expr: Column
) -> tuple[DataFrame, Any]:
    """Checkpoint rows and evaluate an aggregate over them in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(rows.observe(observation, agg_expr.alias("measure")))
    return checkpointed, observation.get["measure"]


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint rows and count them in the same pass."""
    return checkpoint_and_aggregate(rows, F.count(F.lit(1)))
