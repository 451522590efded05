import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from nextclick.llm.quality import (
    DEFAULT_QUALITY_CONFIG,
    drop_low_quality,
    fit_outlier_bounds,
    evaluate_quality,
    compute_text_metrics,
)
from nextclick.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    vocabulary,
    split_words,
)

CLEAN_TEXTS = [generate_text(n, 110 + n % 40) for n in range(80)]

# Synthetic corrupted texts, each with roughly the same token count as the clean texts.
CORRUPTED_TEXTS = {
    "chars_per_token": " ".join(
        f"{random.Random(n).getrandbits(32):x}" for n in range(45)
    ),
    "fallback_share": " ".join(
        f"{word}\ue123" for word in generate_text(100, 70).split()
    ),
    "token_entropy": " ".join(
        random.Random(0).choices(generate_text(101, 6).split(), k=150)
    ),
    "repetitive": "\n".join([generate_text(102, 12)] * 12),
    "too_short": generate_text(103, 19),
}


def reference_quality_metrics(text, model):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(8)
    }
    token_ids = model.encode(text)
    return (
        *(len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text))),
        *(
            len(lines) - len(set(lines)),
            len(repeated_positions),
            len(token_ids),
            sum(map(model.is_byte, token_ids)),
        ),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
        sum(
            (
                n / len(token_ids) * math.log2(len(token_ids) / n)
                for n in Counter(token_ids).values()
            ),
            0.0,
        ),
    )


def test_metrics_match_reference(spark):
    model = SentencePieceProcessor(model_file=vocabulary())
    rows = make_document_rows(
        [*CORRUPTED_TEXTS.values(), "a\na\r\n \n \na\n#1 <b>", "a " * 9, "a " * 8]
    )
    rows += make_edge_case_rows()
    columns = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_tokens n_fallback"
    columns += " base_failed token_entropy"
    quality_df = evaluate_quality(create_documents_df(spark, rows)).select(
        *columns.split()
    )
    assert_same_rows(
        quality_df.collect(),
        [(row[0], *reference_quality_metrics(row[1], model)) for row in rows],
    )


def test_each_rule_rejects_corresponding_corrupted_text(spark, as_if_large):
    documents_df = create_documents_df(
        spark, make_document_rows([*CORRUPTED_TEXTS.values(), *CLEAN_TEXTS, None])
    )
    reasons = dict(evaluate_quality(documents_df).select("doc_id", "reasons").collect())
    assert all(rule in reasons[doc_id] for doc_id, rule in enumerate(CORRUPTED_TEXTS))
    filtered_df = drop_low_quality(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert sorted(row.text for row in filtered_df.collect()) == sorted(CLEAN_TEXTS)


def test_bounds_are_per_language_with_script_fallback(spark):
    cyrillic = [
        text.translate({code: code + 0x3CF for code in range(97, 123)})
        for text in CLEAN_TEXTS
    ]
    trusted_df = create_documents_df(
        spark, [(n, text, None, None) for n, text in enumerate(CLEAN_TEXTS + cyrillic)]
    )
    bounds = fit_outlier_bounds(compute_text_metrics(trusted_df.drop("lang")))
    rows = [(0, cyrillic[0], None, None), (1, cyrillic[0][:500], "latin", None)]
    quality_df = evaluate_quality(
        create_documents_df(spark, rows), bands=bounds
    ).select("doc_id", "language", "kept")
    assert to_sorted_tuples(quality_df.collect()) == [
        (0, "cyrillic", True),
        (1, "latin", False),
    ]


def test_duplicates_do_not_skew_bounds(spark):
    documents_df = create_documents_df(
        spark,
        make_document_rows(CLEAN_TEXTS + [CORRUPTED_TEXTS["token_entropy"]] * 300),
    )
    assert evaluate_quality(documents_df).filter("kept").count() == len(CLEAN_TEXTS)


def generate_hex_text(seed, count):
    # Synthetic corrupted text for testing.
    rng = random.Random(seed)
    return " ".join(f"{rng.getrandbits(32):x}" for _ in range(count))


def get_kept_ids(spark, rows):
    return sorted(
        row.doc_id
        for row in evaluate_quality(create_documents_df(spark, rows))
        .filter("kept")
        .collect()
    )


def test_evaluates_texts_with_rare_length_or_language(spark):
    rows = make_document_rows([*CLEAN_TEXTS, generate_text(200, 9000)]) + [
        (81, generate_text(201, 120), "xx", None)
    ]
    rows += [
        (82, generate_hex_text(0, 9000), "en", None),
        (83, generate_hex_text(1, 45), "yy", None),
    ]
    assert get_kept_ids(spark, rows) == list(range(82))


def test_two_row_table_falls_back_to_prior_bounds(spark):
    assert get_kept_ids(
        spark, make_document_rows([CLEAN_TEXTS[0], generate_hex_text(0, 45)])
    ) == [0]


def test_keeps_clean_non_latin_texts_regardless_of_group_size(spark):
    # Build synthetic words from Devanagari syllables.
    syllables = [
        letter + vowel for letter in "कगचजतदनपबमयरलवसह" for vowel in ("", *"ािीेो")
    ]

    def generate_devanagari_text(rng):
        return " ".join(
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(90)
        )

    group_sizes = [size for size in (1, 9, 10, 11) for _ in range(size)]
    devanagari_rows = [
        (80 + n, generate_devanagari_text(random.Random(n)), f"of {size}", None)
        for n, size in enumerate(group_sizes)
    ]
    assert get_kept_ids(
        spark, make_document_rows(CLEAN_TEXTS) + devanagari_rows
    ) == list(range(111))


def reference_outlier_bounds(values):
    quantiles = np.quantile(np.round(values, 3), (np.arange(200) + 0.5) / 200)
    width, lower, upper = min(
        zip(quantiles[100:] - quantiles[:100], quantiles, quantiles[100:])
    )
    inliers = quantiles[(quantiles >= lower - width) & (quantiles <= upper + width)]
    lower = inliers[len(inliers) // 4]
    upper = inliers[-1 - len(inliers) // 4]
    return np.array([2 * lower - upper, 2 * upper - lower])


def test_filter_results_match_reference(spark, sample_dir):
    rows = evaluate_quality(read_table(spark, sample_dir, "documents")).collect()

    def get_inlier_hashes(records, metric, prior, *keys):
        groups, (lower_margin, upper_margin, noise) = defaultdict(list), getattr(
            DEFAULT_QUALITY_CONFIG, metric
        )
        for record in records:
            groups[tuple(record[key] for key in keys)].append(record)
        for group in groups.values():
            weight = (len(group) / 10) ** 2
            bounds = reference_outlier_bounds([row[metric] for row in group])
            lower, upper = (weight * bounds + prior) / (weight + 1)
            for record, tolerance in (
                (row, noise / row.n_tokens**0.5) for row in group
            ):
                if (
                    lower - tolerance - lower_margin
                    <= record[metric]
                    <= upper + tolerance + upper_margin
                ):
                    yield record.text_hash

    rows_by_hash = {row.text_hash: row for row in rows if not row.base_failed}
    inlier_hashes = set(
        get_inlier_hashes(
            rows_by_hash.values(), "chars_per_token", (1.8, 6), "language"
        )
    )
    inlier_hashes &= set(
        get_inlier_hashes(
            rows_by_hash.values(), "fallback_share", (0, 0.05), "language"
        )
    )
    expected_hashes = set(
        get_inlier_hashes(
            map(rows_by_hash.get, inlier_hashes),
            "token_entropy",
            (5, 11),
            "language",
            "length_class",
        )
    )
    assert (
        {row.text_hash for row in rows if row.kept}
        == expected_hashes
        < set(rows_by_hash)
    )


def test_bounds_are_robust_to_one_third_distinct_outliers(spark):
    # Synthetic spam drawn from a small vocabulary.
    spam = [
        " ".join(random.Random(n).choices(generate_text(101, 6).split(), k=130))
        for n in range(40)
    ]
    assert get_kept_ids(spark, make_document_rows(CLEAN_TEXTS + spam)) == list(
        range(80)
    )
    assert get_kept_ids(
        spark,
        make_document_rows(CLEAN_TEXTS + [generate_hex_text(n, 40) for n in range(40)]),
    ) == [*range(80)]


def test_filter_results_agree_with_unseen_labels(spark, large_sample_dir):
    documents_df = read_table(spark, large_sample_dir, "documents")
    quality_df = evaluate_quality(documents_df).filter("NOT base_failed")
    labelled_df = quality_df.join(
        read_table(spark, large_sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) k")
        .groupBy("quality")
        .avg("k")
        .collect()
    )
    assert pass_rates[1] == pytest.approx(1, abs=0.003) and pass_rates[0] < 0.3


def test_empty_input_returns_no_rows(spark):
    assert drop_low_quality(create_documents_df(spark, [])).isEmpty()
