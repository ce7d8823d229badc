"""Compare lattice probabilities with exhaustive segmentation, and base scores with a count-based reference."""

import math
import random
import zlib
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    lower_ascii,
    generate_prose,
    split_words,
    write_documents,
)
from touchline.llm import jobs, lattice
from touchline.llm.columns import in_fold
from touchline.llm.lattice import UnigramVocabulary
from touchline.llm.likelihood import score_documents

TINY_VOCABULARY = UnigramVocabulary.from_weights(
    {b" ": 4, b"a": 9, b"b": 5, b" a": 3, b"ab": 6, b"aba": 2, "é".encode(): 1}
)


def segmentation_probabilities(data: bytes) -> list[float]:
    """Return the probability of each segmentation of ``data`` into vocabulary pieces."""
    prefixes = [
        data[:size]
        for size in range(1, len(data) + 1)
        if data[:size] in TINY_VOCABULARY.pieces
    ]
    probs = [
        math.exp(TINY_VOCABULARY.pieces[prefix]) * suffix_prob
        for prefix in prefixes
        for suffix_prob in segmentation_probabilities(data[len(prefix) :])
    ]
    return probs if data else [1.0]


def reference_scores(rows, vocabulary, whole_words=False):
    tokenised_docs = [[*split_words(lower_ascii(text)), None] for _, text in rows]
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id, _ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenised_docs, held_out)
        if not is_held_out
        for token in tokens
    )
    total = counts.total()
    score_word = vocabulary.word_scorer()

    def score_token(token):
        lattice_score = (
            vocabulary.end / math.log(10)
            if token is None
            else score_word(token.encode())
        )
        interpolated_prob = (
            Decimal(max(counts[token] - 0.75, 0))
            + Decimal(0.75 * len(counts)) * 10 ** Decimal(lattice_score)
        ) / total
        return float(interpolated_prob.log10()) if whole_words else lattice_score

    token_scores = {token: score_token(token) for token in set().union(*tokenised_docs)}
    for (doc_id, _), tokens, is_held_out in zip(rows, tokenised_docs, held_out):
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(token_scores[token] for token in tokens)
        yield doc_id, is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score, score


def reference_expected_counts(words, pieces):
    """Compute expected piece counts by forward-backward over all substrings, using Decimal to avoid underflow."""
    expected = Counter()
    max_piece_len = max(map(len, pieces))
    for word in words:
        data = b" " + word
        spans = [
            (start, end)
            for start in range(len(data))
            for end in range(start + 1, min(start + max_piece_len, len(data)) + 1)
        ]
        edges = [
            (start, end, Decimal(math.exp(pieces[data[start:end]])))
            for start, end in spans
            if data[start:end] in pieces
        ]
        forward = Counter({0: 1})
        backward = Counter({len(data): 1})
        for start, end, prob in edges:
            forward[end] += forward[start] * prob
        for start, end, prob in reversed(edges):
            backward[start] += prob * backward[end]
            expected[data[start:end]] += float(
                forward[start] * prob * backward[end] / forward[len(data)]
            )
    return expected


def reference_fit_vocabulary(rows, initial_vocab):
    train_texts = [
        text
        for doc_id, text in rows
        if doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 != 1
    ]
    words = {
        word.encode() for text in train_texts for word in split_words(lower_ascii(text))
    }
    fitted_vocab = initial_vocab
    prior = len(initial_vocab.pieces) / 2
    for _ in range(2):
        counts = reference_expected_counts(words, fitted_vocab.pieces)
        total = counts.total() + prior
        pieces = {
            piece: math.log((counts[piece] + prior * math.exp(log_prob)) / total)
            for piece, log_prob in initial_vocab.pieces.items()
        }
        fitted_vocab = UnigramVocabulary(
            pieces, math.log(prior * math.exp(initial_vocab.end) / total)
        )
    return fitted_vocab


@pytest.mark.parametrize("text", ["a", "abababa", "aéb\x00z", "ab aba b"])
def test_forward_algorithm_sums_over_all_segmentations(text):
    total_score = sum(
        TINY_VOCABULARY.word_scorer()(word.encode()) for word in text.split(" ")
    )
    assert total_score == pytest.approx(
        math.log10(sum(segmentation_probabilities(f" {text}".encode())))
    )


def test_loaded_vocabulary_is_normalised_and_scores_real_words_higher():
    vocabulary = UnigramVocabulary.load(jobs.get_tokenizer_path(jobs.PIECE_MODEL))
    assert sum(
        map(math.exp, [*vocabulary.pieces.values(), vocabulary.end])
    ) == pytest.approx(1)
    score = vocabulary.word_scorer()
    assert (
        score(b"the")
        > score(b"house")
        > score(b"uhsoe")
        > score(b"x" * 100_000)
        > -math.inf
    )


def test_scores_match_reference_whether_words_are_broadcast_or_joined(spark, tmp_path):
    rng = random.Random(13)
    texts = [
        *[generate_prose(rng, 60) for _ in range(30)],
        *EDGE_CASE_TEXTS * 2,
        generate_prose(rng, 30_000),
        "w" * 5000,
    ]
    rows = [*enumerate(texts), (None, "no id"), (0, texts[0])]
    vocabulary = UnigramVocabulary.load(jobs.get_tokenizer_path(jobs.PIECE_MODEL))
    scored_df = jobs.lattice_scores(spark, write_documents(tmp_path, rows))
    assert_same_rows(
        collect_rows(scored_df),
        reference_scores(
            rows, reference_fit_vocabulary(rows, vocabulary), whole_words=True
        ),
    )
    mostly_joined_df = score_documents(
        documents(spark, rows),
        TINY_VOCABULARY,
        in_fold(F.col("doc_id"), 1),
        broadcast_words=20,
    )
    assert_same_rows(
        collect_rows(mostly_joined_df), reference_scores(rows, TINY_VOCABULARY)
    )


def test_expected_counts_include_pieces_spanning_chunk_boundaries(monkeypatch):
    monkeypatch.setattr(lattice, "_STRETCH_BYTES", 4)
    words = [b"abababababaab", "aéb".encode()]
    assert dict(TINY_VOCABULARY.expected_counts(words)) == pytest.approx(
        dict(reference_expected_counts(words, TINY_VOCABULARY.pieces))
    )


def test_held_out_texts_score_near_baseline_and_do_not_leak_into_training(
    spark, tmp_path
):
    # Use a synthetic language that the pretrained vocabulary has not seen.
    rng = random.Random(3)
    lexicon = ["".join(rng.choices("qxzjkvw", k=7)) for _ in range(60)]
    rows = [(doc_id, " ".join(rng.choices(lexicon, k=50))) for doc_id in range(60)]
    scored_rows = jobs.lattice_scores(spark, write_documents(tmp_path, rows)).collect()
    held_out = {row.doc_id: row for row in scored_rows if row.held_out}
    assert held_out and all(
        0 > row.score > 1.05 * row.base_score for row in held_out.values()
    )

    modified_rows = [
        (doc_id, "other words " * 50 if doc_id in held_out else text)
        for doc_id, text in rows
    ]
    rescored_df = jobs.lattice_scores(
        spark, write_documents(tmp_path, modified_rows)
    ).filter("NOT held_out")
    assert_same_rows(
        collect_rows(rescored_df),
        [tuple(row) for row in scored_rows if not row.held_out],
    )


def test_all_tokens_are_unknown_without_training_rows(spark):
    row = score_documents(
        documents(spark, [(1, "a b")]), TINY_VOCABULARY, F.lit(True), broadcast_words=0
    ).first()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        pytest.approx(0),
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(jobs.lattice_scores(spark, write_documents(tmp_path, []))) == []
