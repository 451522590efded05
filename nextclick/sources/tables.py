"""Read Parquet tables from a data directory. Table ``x`` is the file or directory ``x.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Event log column names and types, in shard file field order.
LOG_COLUMNS = {
    "province": "string",
    "city": "string",
    "eventbody": "string",
    "eventname": "string",
    "eventtime": "string",
    "lat": "double",
    "lgt": "double",
    "nettype": "string",
    "title": "string",
    "uadevice": "string",
    "uaos": "string",
    "userid": "string",
    "logdate": "int",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in a data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table from a data directory as a stream of its existing and newly added files."""
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The streaming file source needs a directory or a glob. Braces turn a single file into a glob.
    pattern = get_table_path(data_dir, "{" + name + "}")
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def union_logs(**logs: DataFrame) -> DataFrame:
    """Union the logs, using each keyword name as the ``dataset`` value for that log's rows."""
    tagged_logs = [
        log.select(lit(name).alias("dataset"), *LOG_COLUMNS)
        for name, log in logs.items()
    ]
    return reduce(DataFrame.unionByName, tagged_logs)


def read_logs(spark: SparkSession, data_dir: str, *datasets: str) -> DataFrame:
    """Read and union the ``<dataset>_log`` tables, adding a ``dataset`` column."""
    return union_logs(
        **{name: read_table(spark, data_dir, f"{name}_log") for name in datasets}
    )


@dataclass(frozen=True)
class LookupTables:
    """Manually maintained lookup tables used to build user features."""

    city_aliases: DataFrame
    tier_lists: DataFrame
    title_rules: DataFrame

    TABLES = ("city_aliases", "tier_lists", "title_rules")

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> LookupTables:
        """Read the lookup tables from a data directory."""
        return cls(*[read_table(spark, data_dir, name) for name in cls.TABLES])
