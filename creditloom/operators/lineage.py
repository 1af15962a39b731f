"""Checkpointing and staging of intermediate results so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _CHECKPOINT_DIR_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="creditloom-")
            )
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_path(prefix: str) -> str:
    """Return a unique path relative to the checkpoint directory."""
    return f"creditloom/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that several downstream branches can reuse it."""
    get_checkpoint_dir(df.sparkSession)
    # A checkpoint keeps its source's attribute IDs. New IDs avoid ambiguous columns when joining back to the source.
    return df.checkpoint().toDF(*df.columns)


def stage_to_disk(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the checkpoint directory and read it back, for use in iterative algorithms.

    A checkpoint inherits size estimates, which repeated self-joins inflate without bound. A Parquet table
    reports its actual size, so each iteration is planned with accurate statistics.
    """
    path = f"{get_checkpoint_dir(df.sparkSession)}/{make_unique_path('stage')}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
