"""Test chunk-dictionary collocation mining against a brute-force n-gram count."""

import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from nextclick.llm import chunk_dictionary, collocations
from nextclick.llm.chunk_dictionary import count_words, parse_chunks
from nextclick.llm.collocations import CollocationConfig, mine_collocations
from nextclick.llm.key_filter import BloomFilter
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    lower,
    make_edge_case_rows,
    generate_text,
)

RULES = CollocationConfig(min_count=3, top=400, chunk_words=6)


def reference_collocations(rows, config):
    counts_by_lang, results = defaultdict(Counter), []
    for _, text, lang, _ in rows:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for width in range(1, config.max_words + 1):
                phrases = (words[i : i + width] for i in range(len(words) - width + 1))
                counts_by_lang["und" if lang is None else lang].update(phrases)
    for lang, freq in counts_by_lang.items():
        n_words, scored = (
            sum(count for words, count in freq.items() if len(words) == 1),
            [],
        )
        candidates = [
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= config.min_count
        ]
        absorbed = {
            subphrase
            for words in candidates
            for start in range(len(words))
            for subphrase in (
                words[start:end] for end in range(start + 2, len(words) + 1)
            )
            if subphrase != words
            and 100 * freq[words] >= config.absorbed_percent * freq[subphrase]
        }
        for words in set(candidates) - absorbed:
            splits = [
                (split, freq[words[:split]], freq[words[split:]])
                for split in range(1, len(words))
            ]
            score, split, *split_counts = min(
                (1000 * freq[words] * n_words // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(words), freq[words], *split_counts, n_words, score, split)
            )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        results += [
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        ]
    return results


def generate_repetitive_corpus(seed):
    """Generate rows with a small vocabulary, mixed separators, duplicates and repeated phrases."""
    rng = random.Random(seed)
    words = [
        "a",
        "A",
        "b",
        "cd",
        "É",
        "é",
        "😀",
        "￮",
        "x\x00y",
        "new york city hall",
        "z" * 20,
    ]
    separators = [" "] * 25 + ["  ", " \t", ", ", " ?! ", "\r\n", *"\t.\n\x0b\x0c;:"]
    texts = [
        "".join(
            rng.choice(separators) + rng.choice(words) for _ in range(rng.randrange(90))
        )
        for _ in range(60)
    ]
    texts += [texts[0]] * 5 + ["la " * 300, "tick tock " * 100, "...", ", lone"]
    return [
        (i, text, rng.choice(["en", "und", None, "é"]), "s")
        for i, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "rules",
    [
        RULES,
        CollocationConfig(
            max_words=3, min_count=4, absorbed_percent=60, top=25, chunk_words=1
        ),
    ],
)
def test_collocations_match_brute_force(spark, rules):
    rows = generate_repetitive_corpus(1) + make_edge_case_rows()
    actual = mine_collocations(
        create_documents_df(spark, rows).repartition(3), rules=rules
    ).collect()
    assert (
        to_sorted_tuples(actual)
        == to_sorted_tuples(reference_collocations(rows, rules))
        and len(actual) > 50
    )


def test_saturated_bloom_filter_and_shuffle_joins_preserve_results(spark, as_if_large):
    rows = generate_repetitive_corpus(2)
    config = replace(RULES, max_words=4, chunk_words=1000)
    actual = mine_collocations(create_documents_df(spark, rows), rules=config).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_collocations(rows, config)
    )


@pytest.mark.parametrize(
    "rows", [[], make_edge_case_rows()[:3]], ids=["no rows", "no words"]
)
def test_empty_input_returns_no_collocations(spark, rows):
    result_df = mine_collocations(
        create_documents_df(spark, rows),
        rules=CollocationConfig(max_words=2, min_count=1),
    )
    assert result_df.isEmpty() and result_df.columns[:3] == ["group", "rank", "phrase"]


def test_repeated_passage_is_deduplicated_at_any_offset(spark):
    passage = generate_text(1, 2000)
    rows = [
        ("en", f"{generate_text(i, i)} {passage} {generate_text(-i, 3)}")
        for i in range(2, 22)
    ]
    dictionary_df = parse_chunks(spark.createDataFrame(rows, ["group", "text"]), 4, 20)
    assert count_words(dictionary_df).first().n == sum(
        len(text.split()) for _, text in rows
    )
    assert dictionary_df.agg(F.sum("n_own")).first()[0] < 2 * 2000


def test_rare_phrases_of_frequent_words_are_not_shuffled_as_text(spark, monkeypatch):
    words = [f"w{i}" for i in range(100)]
    original_map_texts = chunk_dictionary.map_texts
    shuffled_counts = []

    def spy_map_texts(df, step, schema):
        mapped_df = original_map_texts(df, step, schema)
        if "phrase" in mapped_df.columns:
            shuffled_counts.append(mapped_df.count())
        return mapped_df

    monkeypatch.setattr(chunk_dictionary, "map_texts", spy_map_texts)
    text = " ".join(random.Random(1).choices(words, k=8000)) + ". new york" * 30
    dictionary_df = parse_chunks(
        spark.createDataFrame([("en", text)], ["group", "text"]), 1, 20
    )
    _, bigrams_df = chunk_dictionary.frequent_phrases(
        dictionary_df, max_words=2, min_count=30
    )
    assert bigrams_df.collect() == [("en", b"new york", 30)]
    assert shuffled_counts[0] == 102 and shuffled_counts[1] < 20


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_count = 10**13 + 7
    left_count = 3 * 10**14 + 1
    right_count = 7 * 10**13 + 3
    n_words = 10**15 + 9
    create_df = spark.createDataFrame
    (row,) = collocations._score_weakest_splits(
        create_df(
            [("en", "x y", phrase_count, ["x", "y"])], ["group", "phrase", "a", "words"]
        ),
        create_df(
            [("en", "x", left_count), ("en", "y", right_count)],
            ["group", "phrase", "count"],
        ),
        create_df([("en", n_words)], ["group", "n"]),
    ).collect()
    assert row.score == 1000 * phrase_count * n_words // (left_count * right_count)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    present_keys, absent_keys = np.random.default_rng(1).integers(
        0, 2**64, (2, 5000), np.uint64
    )
    keys_df = spark.createDataFrame(
        zip(present_keys.view(np.int64).tolist()), "key bigint"
    )
    bloom_filter = BloomFilter.of(keys_df, len(present_keys))
    assert (
        bloom_filter.holds(present_keys).all()
        and bloom_filter.holds(absent_keys).mean() < 0.02
    )
