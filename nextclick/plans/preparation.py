"""Jobs that ingest, parse, clean, split and sort the event log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    asc_nulls_last,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from nextclick.config import DEFAULT_RULES, LogRules
from nextclick.functions.cleaning import day_of_month
from nextclick.operators.events import explode_payload, parse_events, with_clean_devices
from nextclick.operators.ordering import with_row_number
from nextclick.operators.profiling import date_range_aggregates
from nextclick.operators.titles import with_matching_rules
from nextclick.plans.common import TRAIN, TRAIN_AND_TEST, read_events, with_cities
from nextclick.scratch import new_scratch_path
from nextclick.sources import shards
from nextclick.sources.output import OutputDirectory
from nextclick.sources.tables import LOG_COLUMNS, union_logs, read_logs, read_table


def ingest_log_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    shard_folder: str | None = None,
) -> DataFrame:
    """Load shard files into a typed event table, and quarantine malformed lines.

    ``shard_folder`` contains one subdirectory per dataset. If omitted, the ``log_lines`` table is
    first written out as shard files.
    """
    if shard_folder is None:
        shard_folder = new_scratch_path(spark, "delivery")
        shards.write_shards(read_table(spark, data_dir, "log_lines"), shard_folder)
    output = OutputDirectory.at(spark, output_dir, "ingest_log_shards")
    return shards.ingest(shards.read_lines(spark, [shard_folder]), output)


def enrich_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Write both logs enriched with module, product, click flag, normalized city and tier.

    All source columns are preserved; the original ``city`` is stored as ``raw_city``.
    """
    events = read_events(spark, data_dir, TRAIN_AND_TEST, rules)
    enriched = with_cities(events.withColumn("raw_city", col("city")), data_dir)
    derived_columns = ["module", "product_id", "city", "tier", "is_click"]
    source_columns = ["raw_city" if name == "city" else name for name in LOG_COLUMNS]
    output = OutputDirectory.at(spark, output_dir, "enrich_log")
    table = output.write_table(
        "enriched_log", enriched.select("dataset", *source_columns, *derived_columns)
    )
    return table.select(
        "dataset",
        "userid",
        "eventtime",
        "logdate",
        "eventname",
        "title",
        *derived_columns,
    )


def payload_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each payload in the train log into one row per entry."""
    entries = explode_payload(read_table(spark, data_dir, "train_log"))
    return entries.select("userid", "eventtime", "pos", "entry_key", "entry_value")


def normalize_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the network type and OS of every train event, and group rare network types."""
    cleaned = with_clean_devices(read_table(spark, data_dir, "train_log"))
    return cleaned.select("userid", "eventtime", "nettype", "net_group", "uaos")


def title_rule_flags(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Flag each distinct title in the train and test logs with the interest rules it matches."""
    logs = read_logs(spark, data_dir, *TRAIN_AND_TEST).filter(col("title").isNotNull())
    titles = logs.groupBy("title").agg(count("*").alias("n_rows"))
    flags = [array_contains("rules", name).alias(name) for name in rules.interest_rules]
    matched = with_matching_rules(titles, read_table(spark, data_dir, "title_rules"))
    return matched.select("title", "n_rows", *flags)


def qualifying_clicks(
    spark: SparkSession, data_dir: str, rules: LogRules = DEFAULT_RULES
) -> DataFrame:
    """Extract the train log's clicks in shop modules, used to build features and labels."""
    clicks = read_events(spark, data_dir, TRAIN, rules).filter("is_click")
    day = day_of_month(col("logdate")).alias("day_of_month")
    return clicks.select(
        "userid", "eventtime", "logdate", day, "module", "product_id", "title"
    )


def temporal_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: LogRules = DEFAULT_RULES,
) -> DataFrame:
    """Write each log's history and label window as tables, and summarize all rows by period.

    Statistics for those two periods are computed from the written tables. Remaining rows are
    reported as ``undated`` or, when the rules bound the periods, ``outside``.
    """
    output = OutputDirectory.at(spark, output_dir, "temporal_split")
    period_filters = {"history": col("in_history"), "label": col("in_label_window")}
    is_undated = col("logdate").isNull()
    splits = []
    for dataset in TRAIN_AND_TEST:
        events = read_events(spark, data_dir, (dataset,), rules)
        tables = [
            output.write_table(
                f"{dataset}_{name}", events.filter(condition).select(*LOG_COLUMNS)
            )
            for name, condition in period_filters.items()
        ]
        remaining = events.filter(
            is_undated | ~(period_filters["history"] | period_filters["label"])
        )
        splits += [union_logs(**{dataset: df}) for df in [*tables, remaining]]
    period = (
        when(is_undated, "undated")
        .when(period_filters["history"], "history")
        .when(period_filters["label"], "label")
        .otherwise("outside")
    )
    return (
        parse_events(reduce(DataFrame.unionByName, splits), rules)
        .groupBy("dataset", period.alias("period"))
        .agg(
            count("*").alias("n_rows"),
            count_if("is_click").alias("n_clicks"),
            count_distinct("userid").alias("users"),
            *date_range_aggregates(),
        )
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to the train log, ordered by the ``eventtime`` string with nulls last."""
    columns = ["eventtime", "userid", "eventname", "title", "logdate"]
    log = read_table(spark, data_dir, "train_log").select(*columns)
    return with_row_number(log, [asc_nulls_last("eventtime")], "pos").select(
        "pos", *columns
    )
