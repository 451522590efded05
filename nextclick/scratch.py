"""Scratch storage for intermediate tables on the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from nextclick.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_scoped_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach."
        )
    return _create_local_temp_dir()


@cache
def _create_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="nextclick-")).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    path = f"{get_scratch_dir(spark)}/nextclick-{app_id}/{prefix}-{uuid.uuid4().hex}"
    _scoped_paths.get([]).append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the paths allocated by :func:`new_scratch_path` within this scope.

    A job's result may still read from them, so write or collect it before the scope exits.
    """
    paths: list[str] = []
    token = _scoped_paths.set(paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in paths:
            fs, hadoop_path = files.resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet in the scratch directory and read it back.

    This truncates lineage, and the result survives executor loss. It also enables column pruning
    and gives the planner accurate size statistics for broadcast join decisions.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
