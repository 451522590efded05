"""Test token counts against the tokenizers and likelihoods against reference implementations."""

import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextclick.llm.lattice import PieceLattice
from nextclick.llm.scoring import score_documents
from nextclick.llm.token_counts import count_tokens
from nextclick.llm.vocabularies import SentencePieceVocabulary
from nextclick.operators.joins import BROADCAST_BYTES_SETTING
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    to_sorted_tuples,
    create_documents_df,
    lower,
    make_document_rows,
    make_edge_case_rows,
    generate_text,
    vocabulary,
    split_words,
)

ROWS = (
    make_document_rows([generate_text(n, 60).title() for n in range(60)])
    + make_edge_case_rows()
)


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceVocabulary(Path(vocabulary()).read_bytes())


@pytest.fixture(scope="module")
def lattice(pieces):
    return PieceLattice(pieces)


@pytest.fixture
def few_tokens_broadcast(spark):
    spark.conf.set(BROADCAST_BYTES_SETTING, "20000")
    yield
    spark.conf.unset(BROADCAST_BYTES_SETTING)


def load_encoder(path):
    if path.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@settings(deadline=None, max_examples=300)
@given(st.text(" \n\r\t▁{};ab<s>é你", max_size=40) | st.text(max_size=20))
def test_pieces_do_not_cross_pre_token_boundaries(pieces, text):
    indices, distinct_pre_tokens = pieces.pre_tokens(pa.array([text])).encode()
    encodings = pieces.encode(distinct_pre_tokens)
    assert [
        piece for index in indices for piece in encodings[index]
    ] == pieces.model.encode(text)


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_token_counts_match_full_text_tokenization(spark, few_tokens_broadcast, name):
    encode = load_encoder(vocabulary(name))
    counts_df = count_tokens(create_documents_df(spark, ROWS), vocabulary(name))
    expected = [
        (r[0], len((r[1] or "").encode()), len(encode(r[1] or ""))) for r in ROWS
    ]
    assert to_sorted_tuples(
        counts_df.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == to_sorted_tuples(expected)


def enumerate_segmentations(text, piece_ids):
    if not text:
        yield []
    for length in range(1, len(text) + 1):
        if text[:length] in piece_ids:
            for suffix_ids in enumerate_segmentations(text[length:], piece_ids):
                yield [piece_ids[text[:length]], *suffix_ids]


def test_lattice_sums_over_every_segmentation(lattice):
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(lattice.pieces)}
    words = [
        word.encode() for word in ("a", "the", "station", "étés", "😀!", "unhappy")
    ]
    log_marginals = []
    expected_counts = np.zeros(len(lattice.prior))
    for word in words:
        paths = list(enumerate_segmentations(b" " + word, piece_ids))
        probs = np.array([lattice.prior[path].prod() for path in paths])
        log_marginals.append(math.log(probs.sum()))
        for path, prob in zip(paths, probs):
            np.add.at(expected_counts, path, 2 * prob / probs.sum())
    weights = np.log(lattice.prior)
    word_counts = np.full(len(words), 2)
    assert lattice.log_marginals(pa.array(words), weights) == pytest.approx(
        log_marginals
    )
    assert np.allclose(
        lattice.expected_uses(pa.array(words), word_counts, weights), expected_counts
    )


def test_long_unspaced_words_match_reference_forward_algorithm(lattice):
    weights = dict(zip(lattice.pieces, np.log(lattice.prior)))
    rng = random.Random(1)
    parts = [
        *"你好世界的一是😀=",
        "the",
        "station",
        "xxxx",
        generate_text(1, 15).replace(" ", ""),
    ]
    words = ["".join(rng.choices(parts, k=count)).encode() for count in range(1, 60)]
    expected = []
    for word in (b" " + word for word in words):
        forward_scores = [0.0]
        for end in range(1, len(word) + 1):
            path_scores = [
                forward_scores[n] + weights.get(word[n:end], -np.inf)
                for n in range(end)[-50:]
            ]
            forward_scores.append(np.logaddexp.reduce(path_scores))
        expected.append(forward_scores[-1])
    assert lattice.log_marginals(
        pa.array(words), np.log(lattice.prior)
    ) == pytest.approx(expected)
    piece_counts = lattice.expected_uses(
        pa.array(words), np.ones(len(words)), np.log(lattice.prior)
    )
    n_bytes = sum(len(word) + 1 for word in words)
    assert piece_counts[:-1] @ list(map(len, lattice.pieces)) == pytest.approx(n_bytes)


def test_scores_match_reference(spark, lattice, few_tokens_broadcast):
    tokenized_docs = [[*split_words(lower(row[1])), None] for row in ROWS]
    held_out = [row[0] is not None and row[0] % 4 == 1 for row in ROWS]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    distinct_tokens = sorted(
        {token for tokens in tokenized_docs for token in tokens[:-1]}
    )
    log_probs = dict(
        zip(
            distinct_tokens,
            lattice.log_marginals(pa.array(distinct_tokens), np.log(lattice.prior)),
        )
    )
    log_probs[None] = math.log(lattice.prior[-1])
    expected = [
        (
            *(
                row[0],
                is_held_out,
                len(tokens),
                sum(token in counts for token in tokens),
                total,
            ),
            sum(
                math.log10((counts[token] + 1) / (total + len(counts) + 1))
                for token in tokens
            ),
            float(sum(log_probs[token] for token in tokens)) / math.log(10),
        )
        for row, tokens, is_held_out in zip(ROWS, tokenized_docs, held_out)
    ]
    scored_df = score_documents(
        create_documents_df(spark, ROWS), col("doc_id") % 4 == 1, adaptation_steps=0
    )
    actual = scored_df.drop("perplexity").collect()
    assert_same_rows(
        *(sorted(rows, key=lambda row: row[-1]) for rows in (actual, expected))
    )


def test_training_improves_score_for_held_out_prose_but_not_noise(spark):
    noise = " ".join(
        "".join(random.Random(n).choices("qwxzjfgh", k=5)) for n in range(100)
    )
    texts = [generate_text(0, 100), noise] + [
        generate_text(n, 300) for n in range(1, 60)
    ]
    documents_df = create_documents_df(spark, make_document_rows(texts))
    held_out = col("doc_id") < 2
    before, after = (
        dict(
            score_documents(documents_df, held_out, None, steps)[
                "doc_id", "score"
            ].collect()
        )
        for steps in (0, 2)
    )
    assert after[0] > 0.7 * before[0] and after[1] < before[1] and after[0] > after[1]


def test_empty_input_returns_no_rows(spark):
    assert (
        count_tokens(create_documents_df(spark, [])).isEmpty()
        and score_documents(create_documents_df(spark, [])).isEmpty()
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    (row,) = score_documents(
        create_documents_df(spark, make_document_rows(["a b"])), lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0.0,
    )
    assert row.score < 0
