"""Mine collocations: phrases whose words co-occur far more often than expected by chance."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    row_number,
    split,
    struct,
)

from nextclick.llm.chunk_dictionary import count_words, frequent_phrases, parse_chunks
from nextclick.llm.documents import text_or_empty
from nextclick.llm.tasks import store_result
from nextclick.operators.joins import join_lookup
from nextclick.scratch import materialize
from nextclick.session import default_settings

UNKNOWN_GROUP = "und"


@dataclass(frozen=True)
class CollocationConfig:
    """Reporting thresholds and chunking settings for collocation mining.

    Attributes:
        max_words: Maximum number of words in a candidate phrase. The minimum is two.
        min_count: Minimum number of occurrences of a candidate within its group.
        absorbed_percent: A candidate is dropped if a longer candidate that contains it has at least
            this percentage of its count.
        top: Maximum number of phrases reported per group.
        chunk_words: Mean chunk length in words. Shorter chunks deduplicate better but overlap more.
            Does not affect the result.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_percent: int = 100
    top: int = 2000
    chunk_words: int = 48

    def __post_init__(self) -> None:
        if self.max_words < 2 or min(self.min_count, self.top, self.chunk_words) < 1:
            raise ValueError(
                "max_words must be at least 2, and the other numbers at least 1"
            )


DEFAULT_COLLOCATION_CONFIG = CollocationConfig()


def mine_collocations(
    documents: DataFrame,
    per: Column | str = "lang",
    rules: CollocationConfig = DEFAULT_COLLOCATION_CONFIG,
) -> DataFrame:
    """Return the top collocations for each ``group``, the value of ``per`` cast to a string.

    ASCII letters are lowercased. Texts are split into segments at ``.,;:!?`` and line breaks, and
    segments into words at spaces and tabs. Every occurrence within a segment counts, including
    overlapping ones.

    A ``phrase`` occurs ``a`` times among the group's ``n`` words. When split after ``cut`` words,
    its left and right parts occur ``l`` and ``r`` times, giving the exact ``score``
    floor(1000 a n / (l r)). The lowest-scoring split is used, with ties going to the earliest.
    ``rank`` starts at 1 and orders by score and then ``a``, both descending, and then by the
    phrase's UTF-8 bytes.

    A null group becomes ``und``. Null and empty texts contribute nothing, long texts are never
    truncated, and duplicate rows each count. Extra columns, including ids, are ignored. Empty input
    gives empty output.
    """
    spark = documents.sparkSession
    group_col = col(per) if isinstance(per, str) else per
    group = coalesce(group_col.cast("string"), lit(UNKNOWN_GROUP))
    texts = documents.select(group.alias("group"), text_or_empty().alias("text"))

    def build() -> DataFrame:
        chunks = parse_chunks(texts, rules.max_words - 1, rules.chunk_words)
        # The dictionary can be as large as the corpus and shares disk with every later shuffle.
        with default_settings(spark, {"spark.sql.parquet.compression.codec": "zstd"}):
            dictionary = store_result(spark, "chunks", lambda: chunks)
        tables = frequent_phrases(dictionary, rules.max_words, rules.min_count)
        counts = reduce(DataFrame.union, tables).withColumn(
            "phrase", expr("string(phrase)")
        )
        candidates = counts.toDF("group", "phrase", "a").withColumn(
            "words", split("phrase", " ")
        )
        pruned = _drop_subsumed_phrases(candidates.filter("size(words) > 1"), rules)
        group_sizes = materialize(count_words(dictionary), "group-sizes")
        return _rank_top_phrases(
            _score_weakest_splits(
                materialize(pruned, "candidates"), counts, group_sizes
            ),
            rules.top,
        )

    # Push down the window group limit so each task shuffles only its top phrases per group.
    limit_pushdown_conf = {
        "spark.sql.optimizer.windowGroupLimitThreshold": str(rules.top)
    }
    with default_settings(spark, limit_pushdown_conf):
        return store_result(spark, "collocations", build)


def _drop_subsumed_phrases(
    candidates: DataFrame, rules: CollocationConfig
) -> DataFrame:
    """Drop candidates contained in a longer one with at least ``absorbed_percent`` of the count."""
    spans = ", ".join(
        f"struct({start} AS first, {length} AS length)"
        for length in range(2, rules.max_words + 1)
        for start in range(rules.max_words - length + 1)
    )
    superphrase_counts = (
        candidates.selectExpr("*", f"inline(array({spans}))")
        .filter("length < size(words) AND first + length <= size(words)")
        .groupBy(
            "group", expr("array_join(slice(words, first + 1, length), ' ') AS phrase")
        )
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = 100 * col("longer") >= rules.absorbed_percent * col("a")
    joined = candidates.join(superphrase_counts, ["group", "phrase"], "left")
    return joined.filter(col("longer").isNull() | ~is_subsumed).drop("longer")


def _score_weakest_splits(
    candidates: DataFrame, counts: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS cut"
    ).selectExpr(
        "group",
        "phrase",
        "a",
        "cut",
        "substring_index(phrase, ' ', cut) AS head",
        "substring_index(phrase, ' ', cut - size(words)) AS tail",
    )
    splits = join_lookup(splits, counts.toDF("group", "head", "l"), ["group", "head"])
    splits = join_lookup(splits, counts.toDF("group", "tail", "r"), ["group", "tail"])
    score = expr("(CAST(a AS decimal(38)) * n * 1000) div (CAST(l AS decimal(38)) * r)")
    weakest = F.min(struct(score.alias("score"), "cut", "l", "r")).alias("weakest")
    scored = (
        join_lookup(splits, group_sizes, "group")
        .groupBy("group", "phrase", "a", "n")
        .agg(weakest)
    )
    return scored.select("group", "phrase", "a", "n", "weakest.*")


def _rank_top_phrases(scored: DataFrame, top_n: int) -> DataFrame:
    rank_window = Window.partitionBy("group").orderBy(
        desc("score"), desc("a"), "phrase"
    )
    ranked = scored.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= top_n
    )
    rank = col("rank").cast("bigint")
    return ranked.select("group", rank, "phrase", "a", "l", "r", "n", "score", "cut")
