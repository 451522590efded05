"""Process each distinct token in a corpus once, then aggregate the results per document."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    inline,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from nextclick.arrow_steps import Columns
from nextclick.llm.tasks import map_texts
from nextclick.llm.words import WordSpans, build_list_array
from nextclick.operators.joins import get_broadcast_limit
from nextclick.scratch import materialize

Splitter = Callable[[pa.Array], WordSpans]

# Memory overhead per entry in a task's hash table, excluding the token itself.
_ENTRY_OVERHEAD_BYTES = 64
_MAX_BROADCAST_TOKEN_BYTES = 1024


def count_distinct_tokens(
    texts: DataFrame, split: Splitter, flag_col: str | None = None
) -> DataFrame:
    """Return each distinct ``token`` (binary) with its number of ``occurrences``.

    If ``flag_col`` names a boolean column, ``flagged`` counts occurrences in rows where it is true.
    Counts are pre-aggregated within each task before the shuffle, so frequent tokens cause no skew.
    """
    count_cols = ["occurrences", "flagged"] if flag_col else ["occurrences"]

    def count_chunk(chunk: pa.RecordBatch) -> Columns:
        words = split(chunk["text"])
        codes, tokens = words.encode()
        columns = {"token": tokens, "occurrences": np.bincount(codes)}
        if flag_col:
            is_flagged = chunk[flag_col].to_numpy(zero_copy_only=False)[words.rows]
            columns["flagged"] = np.bincount(codes[is_flagged], minlength=len(tokens))
        return columns

    schema = ", ".join(["token binary", *[f"{name} bigint" for name in count_cols]])
    partial_counts = map_texts(
        texts.select("text", *[flag_col] if flag_col else []), count_chunk, schema
    )
    return partial_counts.groupBy("token").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def sum_per_text(
    texts: DataFrame, split: Splitter, token_table: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Replace each row's ``text`` with its token count, ``n_parts``, and sums of ``value_cols``.

    ``token_table`` is a materialized result of :func:`count_distinct_tokens` with the numeric
    columns ``value_cols``. It is joined to each text's token frequencies. The most frequent tokens,
    up to the broadcast limit, are joined map-side. Only the remaining rare tokens are shuffled,
    which avoids skew.
    """
    frequent = texts.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(token_table, value_cols)
    )
    passthrough_fields = texts.drop("text").dtypes

    def join_frequent(chunk: pa.RecordBatch) -> Columns:
        words = split(chunk["text"])
        codes, tokens = words.encode()
        row_token_keys, frequencies = np.unique(
            words.rows << 32 | codes, return_counts=True
        )
        rows = row_token_keys >> 32
        codes = row_token_keys & 0xFFFFFFFF
        lookup_indices = pc.index_in(
            tokens.cast(pa.binary()), frequent.value["token"].cast(pa.binary())
        )
        columns = {name: chunk[name] for name, _ in passthrough_fields} | {
            "n_parts": words.counts
        }
        for name in value_cols:
            token_values = (
                frequent.value[name].take(lookup_indices).fill_null(0).to_numpy()
            )
            columns[name] = np.bincount(
                rows, frequencies * token_values[codes], len(chunk)
            )
        is_rare = lookup_indices.is_null().to_numpy(zero_copy_only=False)[codes]
        rare_arrays = [tokens.take(codes[is_rare]), frequencies[is_rare]]
        entries = pa.StructArray.from_arrays(rare_arrays, ["token", "frequency"])
        return columns | {
            "rare": build_list_array(
                entries, np.bincount(rows[is_rare], None, len(chunk))
            )
        }

    fields = [f"{name} {dtype}" for name, dtype in passthrough_fields] + [
        f"{name} double" for name in value_cols
    ]
    fields += ["n_parts bigint", "rare array<struct<token: binary, frequency: int>>"]
    partial_sums = map_texts(texts, join_frequent, ", ".join(fields))
    partial_sums = materialize(
        partial_sums.withColumn("row_no", monotonically_increasing_id()), "sums"
    )
    rare_sums = (
        partial_sums.select("row_no", inline("rare"))
        .join(token_table.select("token", *value_cols), "token")
        .groupBy("row_no")
        .agg(
            *[
                F.sum(col("frequency") * col(name)).alias(f"rare_{name}")
                for name in value_cols
            ]
        )
    )
    return partial_sums.join(rare_sums, "row_no", "left").select(
        *[name for name, _ in passthrough_fields],
        "n_parts",
        *[(col(name) + zeroifnull(f"rare_{name}")).alias(name) for name in value_cols],
    )


def _collect_most_frequent(
    token_table: DataFrame, value_cols: Sequence[str]
) -> pa.Table:
    """Collect the tokens in the highest frequency buckets that together fit the broadcast limit."""
    remaining_bytes = get_broadcast_limit(token_table.sparkSession)
    short_tokens = token_table.filter(length("token") <= _MAX_BROADCAST_TOKEN_BYTES)
    frequency_bucket = floor(8 * log2("occurrences"))
    sizes = (
        short_tokens.groupBy(frequency_bucket)
        .agg(F.sum(length("token") + _ENTRY_OVERHEAD_BYTES))
        .collect()
    )
    fits_broadcast = lit(False)
    for bucket, n_bytes in sorted(sizes, reverse=True):
        remaining_bytes -= n_bytes
        if remaining_bytes < 0:
            break
        fits_broadcast = frequency_bucket >= bucket
    return (
        short_tokens.filter(fits_broadcast)
        .select("token", *value_cols)
        .toArrow()
        .combine_chunks()
    )
