"""Pipeline that turns raw documents into training corpus shards.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, regardless of name. Every stage processes long texts without
truncation, treats a null id like any other id, and returns an empty result for empty input.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, octet_length, row_number, struct, zeroifnull

from nextclick.llm.decontamination import drop_contaminated, find_contamination
from nextclick.llm.documents import ROW_KEY, select_keyed_texts, unpack, row_struct
from nextclick.llm.jobs import N_SHARDS, build_standard_mix
from nextclick.llm.quality import drop_low_quality
from nextclick.llm.sharding import assign_shards, write_shards
from nextclick.llm.similarity_join import drop_near_duplicates
from nextclick.llm.tasks import store_result
from nextclick.scratch import scratch_scope
from nextclick.session import get_session
from nextclick.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or tokenize atypically for their language.

    Null and empty texts are dropped. A null language falls back to the text's writing script.
    Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% Jaccard on 5-word shingles).

    Null and empty texts never match and are kept. Among rows with the same id and text, one is
    kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the ``benchmark`` table in the data directory.

    Null and empty texts never match and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(
        docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share. Upsampled copies keep their id.

    Null is treated as a separate source. Null and empty texts have zero weight and are sampled
    like any other. Duplicate rows are sampled the same number of times.
    """
    return build_standard_mix(docs).corpus()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``size``, ``shard`` and ``slot`` columns, balancing the shards by byte size.

    Existing columns with these names are overwritten. Duplicate rows are assigned independently so
    that a model doesn't see them consecutively. A null or empty text counts as one byte.
    """
    other_columns = col("row").dropFields("text").cast("string")
    copy_no = row_number().over(Window.partitionBy(*ROW_KEY).orderBy(other_columns))
    numbered = select_keyed_texts(docs, row_struct()).select(
        *ROW_KEY, "row", copy_no.alias("copy_no")
    )
    size = zeroifnull(octet_length("row.text")) + 1
    sharded = assign_shards(numbered, N_SHARDS, size, group=struct(*ROW_KEY, "copy_no"))
    return unpack(sharded, "size", "shard", "slot")


STAGES = [
    ("quality_rules", filter_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, storing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store_result(spark, name, partial(stage, spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line, write the shards and delete intermediate results."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data", required=True, help="folder of documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args(argv)
    spark = get_session()
    with scratch_scope(spark):
        write_shards(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
