"""Snapshots of the training state in shared storage, used to resume after a failure."""

from __future__ import annotations

import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from nextclick.session import forced_settings
from nextclick.sources import files

# The files are evenly sized and occupy all cores. Splitting or coalescing them would skew the
# tasks, each of which shuffles its own histograms in every pass. Batches are small because user
# rows are wide.
_ONE_TASK_PER_FILE = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
    "spark.sql.inMemoryColumnarStorage.batchSize": "512",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


class SnapshotStore:
    """Versioned snapshots of the users, their log odds and the training progress of all models.

    The latest snapshot's users are cached. If an executor is lost, only its cached partitions are
    re-read. A failed job resumes from the latest snapshot on restart.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark, self._folder = spark, folder
        self._written: str | None = None
        self.users: DataFrame | None = None

    def resume(self) -> dict[str, Any] | None:
        """Load the latest complete snapshot and return its progress, or None if none exists."""
        for name in reversed(files.list_dir(self._spark, self._folder)):
            snapshot_path = f"{self._folder}/{name}"
            if files.is_complete(self._spark, snapshot_path):
                self._open(self._spark.read, snapshot_path)
                return files.read_json(self._spark, f"{snapshot_path}/progress.json")
        return None

    def store(self, n_passes: int, users: DataFrame, progress: dict[str, Any]) -> None:
        """Write a snapshot, then delete the previous one written by this instance, if any."""
        snapshot_path = f"{self._folder}/pass-{n_passes:07}-{uuid.uuid4().hex}"
        users.write.parquet(f"{snapshot_path}/users")
        files.write_json(
            self._spark, f"{snapshot_path}/progress.json", progress, indent=None
        )
        files.mark_complete(self._spark, snapshot_path)
        self.release()
        self._open(self._spark.read.schema(users.schema), snapshot_path)
        if self._written:
            fs, previous_path = files.resolve_hadoop_path(self._spark, self._written)
            fs.delete(previous_path, True)
        self._written = snapshot_path

    def release(self) -> None:
        """Unpersist the cached users. They remain readable from storage."""
        if self.users is not None:
            self.users.unpersist()

    def _open(self, reader: DataFrameReader, snapshot_path: str) -> None:
        """Cache a snapshot's users eagerly, since files are assigned to partitions on first use."""
        with forced_settings(self._spark, _ONE_TASK_PER_FILE):
            self.users = reader.parquet(f"{snapshot_path}/users").cache()
            self.users.select().write.format("noop").mode("overwrite").save()
