"""Compute ordered running totals without moving a whole table or group into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    get,
    monotonically_increasing_id,
    spark_partition_id,
)

from nextclick.functions.arrays import array_literal
from nextclick.scratch import materialize


def with_offsets(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add ``row_no`` and ``offset``: the count and total ``size`` of all preceding rows.

    Rows are range-partitioned, sorted and prefix-summed within each partition, then materialised.
    Only the per-partition totals are collected to the driver. The input partition ID breaks ties,
    so a skewed key is spread across many partitions.
    """

    @arrow_udf("bigint")
    def exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array(total + np.cumsum(sizes) - sizes)
            total += sizes.sum()

    partition_local_columns = {
        "range_no": spark_partition_id(),
        "row_no": monotonically_increasing_id(),
        "offset": exclusive_prefix_sum.asNondeterministic()("size"),
    }
    sorted_df = materialize(
        df.withColumn("origin", spark_partition_id())
        .repartitionByRange(*order_by, "origin")
        .sortWithinPartitions(*order_by)
        .drop("origin")
        .withColumns(partition_local_columns),
        "sorted",
    )
    totals_df = sorted_df.groupBy("range_no").agg(
        F.min("row_no"), count("*"), F.sum("size")
    )
    partition_totals = sorted(totals_df.collect())
    shifts = [(0, 0)] * (partition_totals[-1].range_no + 1 if partition_totals else 0)
    rows_before = size_before = 0
    for partition_id, first_row_no, n_rows, size in partition_totals:
        shifts[partition_id] = rows_before - first_row_no, size_before
        rows_before = rows_before + n_rows
        size_before = size_before + size
    shift = get(array_literal(shifts, "array<bigint>"), "range_no")
    return sorted_df.withColumns(
        {"row_no": col("row_no") + shift[0], "offset": col("offset") + shift[1]}
    ).drop("range_no")
