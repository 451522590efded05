"""Output directory for a job's tables, models, recommendations and report."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from nextclick.config import LogRules
from nextclick.scratch import new_scratch_path
from nextclick.sources import files

logger = logging.getLogger(__name__)

RECOMMENDATIONS = "recommendations"
REPORT = "report.json"

# Expected name prefixes within an output. A directory with any other entry is never overwritten.
_TABLE_ENTRY_PREFIXES = ("part-", ".part-", "_", "._", "dataset=", "outcome=")

# Standard CSV that round-trips IDs: quotes are doubled and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def digest(value: object) -> str:
    """Return a truncated SHA-256 hash of ``repr(value)``."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


@dataclass(frozen=True)
class OutputDirectory:
    """A directory of named job outputs. A rerun overwrites only those outputs."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, job: str) -> OutputDirectory:
        """Return the output directory at ``root``, defaulting to a new scratch path."""
        output = cls(spark, root or new_scratch_path(spark, job))
        logger.info("%s writes to %s", job, output.root)
        return output

    @classmethod
    def resuming(
        cls,
        spark: SparkSession,
        root: str | None,
        job: str,
        rules: LogRules | None = None,
    ) -> OutputDirectory:
        """Like :meth:`at`, for a job that resumes from the state of previous runs.

        Raises ``ValueError`` if the state was written by another job or with a different cutoff
        or rules, since reusing it would silently produce incorrect results.
        """
        output = cls.at(spark, root, job)
        owner = f"{job}-{digest(rules)}"
        if set(files.list_dir(spark, output.path("_owner"))) - {owner}:
            raise ValueError(
                f"{output.root} holds the state of another job or of other rules."
            )
        files.make_dirs(spark, output.path(f"_owner/{owner}"))
        return output

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return f"{self.root}/{name}"

    @property
    def training_state(self) -> str:
        """Path of the training checkpoints that a rerun resumes from."""
        return self.path("training")

    def stage(
        self, name: str, build: Callable[[OutputDirectory], object], *depends_on: object
    ) -> OutputDirectory:
        """Return the directory of a cached stage, calling ``build`` to populate it if needed.

        A stage is reused only if it completed with the same ``depends_on`` values.
        """
        suffix = f"-{digest(depends_on)}" if depends_on else ""
        stage = OutputDirectory(self.spark, self.path(f"stages/{name}{suffix}"))
        if files.is_complete(self.spark, stage.root):
            logger.info("reusing the finished stage %s", stage.root)
        else:
            build(stage)
            files.mark_complete(self.spark, stage.root)
        return stage

    def write_table(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write a Parquet table, optionally partitioned by a column, and read it back."""
        writer = self._replacing(name, df).option("partitionOverwriteMode", "static")
        writer.parquet(self.path(name), partitionBy=partition_by)
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def read_table(self, name: str) -> DataFrame:
        """Read a table written by :meth:`write_table`."""
        return self.spark.read.parquet(self.path(name))

    def stream_table(self, name: str, schema: str) -> DataFrame:
        """Read a table as a stream, so it is ingested once rather than in every micro-batch."""
        return self.spark.readStream.schema(schema).parquet(self.path(name))

    def write_recommendations(self, df: DataFrame) -> DataFrame:
        """Write recommendations as CSV part files with headers, and read them back."""
        path = self.path(RECOMMENDATIONS)
        self._replacing(RECOMMENDATIONS, df).options(**_CSV_OPTIONS).csv(path)
        # Use a null sentinel that matches no ID to distinguish quoted empty IDs from nulls.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(df.schema).csv(path)

    def report(self, **metrics: Any) -> None:
        """Log a run's metrics and save them as JSON alongside its outputs."""
        logger.info("report: %s", metrics)
        files.write_json(self.spark, self.path(REPORT), metrics)

    def read_report(self) -> dict[str, Any]:
        """Read the metrics saved by :meth:`report`."""
        return files.read_json(self.spark, self.path(REPORT))

    def _replacing(self, name: str, df: DataFrame) -> DataFrameWriter:
        for entry in files.list_dir(self.spark, self.path(name)):
            if not entry.startswith(_TABLE_ENTRY_PREFIXES):
                raise FileExistsError(
                    f"{self.path(name)} holds more than earlier output: {entry}"
                )
        return df.write.mode("overwrite")
