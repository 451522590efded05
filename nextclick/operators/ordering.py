"""Distributed row numbering that avoids moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from nextclick.functions.arrays import array_literal
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col``, a zero-based bigint row number in the given sort order.

    Rows are range partitioned, sorted and materialized. The row number is the position within the
    partition plus the sizes of all preceding partitions; only one summary row per partition is
    collected. Ties are split by source partition ID, so a skewed key spans multiple partitions.
    The order of ties is arbitrary but stable across reads of the result.
    """
    sorted_df = materialize(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_id": monotonically_increasing_id()}
        ),
        "sorted",
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min("_id"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    preceding_rows = 0
    for partition_id, first_id, row_count in partition_stats:
        offsets[partition_id] = preceding_rows - first_id
        preceding_rows += row_count
    offset = get(array_literal(offsets, "bigint"), "_range")
    return sorted_df.withColumn(output_col, col("_id") + offset).drop("_range", "_id")


def with_group_row_number(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number rows like :func:`with_row_number`, restarting at 0 per non-null ``group_col`` value.

    A window function would process each group in one task. This scales to groups of any size.
    """
    numbered = with_row_number(df, [group_col, *order_by], output_col)
    group_offsets = materialize(
        numbered.groupBy(group_col).agg(F.min(output_col).alias("_start")), "starts"
    )
    return join_lookup(numbered, group_offsets, group_col, salt=col(output_col)).select(
        *df.columns, (col(output_col) - col("_start")).alias(output_col)
    )
