"""Jobs that run each operator on the full tables of a data directory with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark``
(item_id, text), ``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    md5,
    octet_length,
    sha1,
    sha2,
    size,
    when,
)

from nextclick.llm.archive_reader import read_index, read_records, resolve_revisits
from nextclick.llm.archive_writer import write_archives
from nextclick.llm.clustering import cluster_vectors, quantise
from nextclick.llm.collocations import mine_collocations
from nextclick.llm.decontamination import find_contamination
from nextclick.llm.documents import text_or_empty
from nextclick.llm.licences import scan_licences
from nextclick.llm.mixing import Mix, mix_sources
from nextclick.llm.passages import find_repeated_passages
from nextclick.llm.quality import METRICS, evaluate_quality
from nextclick.llm.scoring import score_documents
from nextclick.llm.sharding import assign_shards
from nextclick.llm.similarity_join import jaccard_join
from nextclick.llm.tasks import broadcast_if_small, store_result
from nextclick.llm.token_counts import count_tokens
from nextclick.llm.toxicity import ToxicityModel
from nextclick.scratch import materialize, new_scratch_path
from nextclick.sources.tables import read_table

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MAX_REPEATS = 2

CONTEXT_TOKENS = 4096
N_SHARDS = 16

EMBEDDING_SIZE = 64
N_CLUSTERS = 40
CLUSTER_ROUNDS = 5
CLUSTER_SEED = 2


def build_standard_mix(documents: DataFrame) -> Mix:
    """Mix sources by ``SOURCE_WEIGHTS``, targeting ``MIX_BUDGET`` times their total word count."""
    return mix_sources(documents, SOURCE_WEIGHTS, MIX_BUDGET, MAX_REPEATS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words the standard mix samples from each document, with its source's target."""
    mix = build_standard_mix(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    quotas_df = broadcast_if_small(mix.quotas.withColumnRenamed("source", "name"))
    decisions_df = mix.decisions().join(
        quotas_df, col("source").cast("string").eqNullSafe(col("name"))
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def source_and_language_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix with equal quotas for all sources and languages, and report the quota each copy fills.

    A document is eligible for both its source and its language, so the quotas compete for it.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    memberships = array(
        *[concat_ws(":", lit(name), name) for name in ("source", "lang")]
    )
    mix = mix_sources(documents, (1,), MIX_BUDGET, MAX_REPEATS, memberships)
    return mix.decisions().select(
        "doc_id", "source", "lang", "size", "copies", "taken_for"
    )


def licence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences detected in each document, and any legal text that matches no rule."""
    licences_df = scan_licences(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return licences_df.select(
        "doc_id", "licences", "category", "sentence_ids", "unknown_sentences"
    )


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed the context window."""
    counts_df = count_tokens(read_table(spark, data_dir, "documents"))
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def likelihood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a subword model trained on six sevenths of them."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by 4-word shingle Jaccard similarity >= 0.85, and count each one's links."""
    components_df = jaccard_join(
        read_table(spark, data_dir, "documents"), width=4, threshold=0.85
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and hash the matched item IDs."""
    documents = read_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def shard_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and a slot so that shards are nearly equal in byte size.

    Only text digests are shuffled. Shards are balanced by ``bytes``, so ``grown_shard`` is null:
    adding a shard would move every shard boundary.
    """
    text = text_or_empty()
    digests_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text) + 1).alias("size"),
        crc32(text).alias("text_crc32"),
        md5(text).alias("digest"),
    )
    sharded_df = assign_shards(
        digests_df, N_SHARDS, size=col("size"), group=col("digest")
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List passages of at least 50 words that are exact or near duplicates of earlier text."""
    return find_repeated_passages(read_table(spark, data_dir, "documents")).drop(
        "text_hash"
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's quality by length, repetition and tokenizer fertility."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "reasons", *METRICS
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages, then read the archives back and resolve each record to its payload."""
    archive_dir = (
        f"{output_dir}/archives" if output_dir else new_scratch_path(spark, "archives")
    )
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = read_records(read_index(spark, archive_dir)).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        length("payload").cast("bigint").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    original_cols = ("page_id", "payload_bytes", "payload_digest")
    return resolve_revisits(materialize(records_df, "records"), *original_cols).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out a fifth of the labels for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel.train(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scores_df = store_result(spark, "toxicity", lambda: model.score(documents))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", predicted)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each language's top 2,000 collocations of 2 to 5 words that occur at least 100 times."""
    collocations_df = mine_collocations(
        read_table(spark, data_dir, "documents"), per="lang"
    )
    return collocations_df.withColumnRenamed("group", "lang")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the embeddings, and report each one's distance, inertias and centroid digest."""
    vectors = quantise(read_table(spark, data_dir, "embeddings"), EMBEDDING_SIZE)
    clustering = cluster_vectors(vectors, N_CLUSTERS, CLUSTER_ROUNDS, CLUSTER_SEED)
    (total_inertia,) = clustering.centroids.agg(F.sum("inertia")).first()
    clusters_df = clustering.centroids.select(
        "cluster",
        col("inertia").try_cast("bigint").alias("cluster_inertia"),
        lit(total_inertia).try_cast("bigint").alias("inertia"),
        expr(
            "sha2(array_join(CAST(centroid AS array<string>), ','), 256) AS centroid_sha256"
        ),
    )
    enriched_df = clustering.assignments.join(broadcast(clusters_df), "cluster")
    return enriched_df.select(
        "vec_id", "cluster", "distance", *clusters_df.columns[1:], "searches"
    )
