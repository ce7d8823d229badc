"""Test quality signals against a pure Python reference, and the label model on votes with known accuracies."""

import random
import re
from collections import Counter

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_words,
    write_documents,
)
from touchline.llm import jobs
from touchline.llm.quality_rules import (
    ABSTAIN,
    BAD,
    GOOD,
    estimate_accuracies,
    with_signals,
)


def reference_signals(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_signals_match_reference_and_votes_keep_prose_and_reject_junk(spark, tmp_path):
    rng = random.Random(2)
    clean = [generate_prose(rng, rng.randrange(12, 300)) for _ in range(80)] + [
        generate_prose(rng, 40_000)
    ]
    # Each of these fails exactly one rule, so a filter that requires every rule to pass would drop them.
    flawed = [
        generate_prose(rng, 120).replace(".", ""),
        generate_prose(rng, 120).upper(),
    ]
    # Synthetic low-quality documents.
    junk = [
        sep.join(split_words(generate_prose(rng, 80)))
        for sep in (" | ", "### ", "$$$ ")
        for _ in range(4)
    ]
    junk += [
        " ".join(word for word in split_words(generate_prose(rng, 8)) for _ in range(5))
        for _ in range(4)
    ]
    borderline = [
        " ".join(["a b c d e", *map(str, range(n)), "a b c d e"]) for n in (39, 40)
    ]
    rows = [
        *enumerate(
            [
                *clean,
                *flawed,
                *junk,
                *borderline,
                *EDGE_CASE_TEXTS,
                "x\n x\nx\n\n\nx",
                "a " * 7,
            ]
        )
    ]
    rows += [(None, clean[0]), rows[0]]

    result = jobs.quality_votes(spark, write_documents(tmp_path, rows)).collect()
    assert_same_rows(
        [row[:7] for row in result],
        [(doc_id, *reference_signals(text)) for doc_id, text in rows],
    )
    kept_texts = {dict(rows)[row.doc_id] for row in result if row.kept}
    assert kept_texts >= {*clean, *flawed} and not kept_texts & {
        *junk,
        *EDGE_CASE_TEXTS,
    }
    assert not any(row.kept for row in result if row.base_failed)


def test_clean_corpus_keeps_all_documents(spark, tmp_path):
    rng = random.Random(3)
    rows = [
        (doc_id, generate_prose(rng, rng.randrange(10, 200))) for doc_id in range(50)
    ]
    assert all(
        row.kept
        for row in jobs.quality_votes(spark, write_documents(tmp_path, rows)).collect()
    )


def test_accuracies_are_recovered_without_labels():
    rng = random.Random(4)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)
    pattern_counts = Counter()
    for _ in range(30_000):
        true_label = GOOD if rng.random() < 0.7 else BAD
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(vote if rng.random() < 0.8 else ABSTAIN for vote in votes)
        ] += 1
    good, bad = estimate_accuracies(
        pattern_counts, ["junk"] * len(accuracies), prior_share=0.001
    )
    assert (good.share, bad.share) == pytest.approx((0.7, 0.3), abs=0.02)
    assert [1 - rate for rate in good.bad_rates] == pytest.approx(accuracies, abs=0.03)
    assert bad.bad_rates == pytest.approx(accuracies, abs=0.03)


def test_with_signals_preserves_extra_columns_and_overwrites_signal_columns(spark):
    df = documents(spark, [(1, "two words")]).selectExpr("*", "'old' AS n_words")
    row = with_signals(df).first()
    assert (row["record"], row["a.b"], row["n_words"]) == ("extra", "extra", 2)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(jobs.quality_votes(spark, write_documents(tmp_path, []))) == []


def test_line_ends_sentence_if_no_alphanumeric_follows_last_terminator(spark):
    terminated = [
        "It ends.",
        "It ends." + " " * 8,
        'Really?!")' + "-" * 50_000,
        "好。\r",
        "." * 200_000,
    ]
    unterminated = [
        "т.е. нет",
        "pi is 3.14",
        "no mark",
        "." * 200_000 + "x",
        "-" * 200_000,
    ]
    counts_df = (
        with_signals(documents(spark, enumerate(terminated + unterminated)))
        .orderBy("doc_id")
        .select("n_sentence_lines")
    )
    assert [count for (count,) in counts_df.collect()] == [1] * len(terminated) + [
        0
    ] * len(unterminated)


def test_logs_when_fit_does_not_converge(caplog):
    estimate_accuracies(
        {(GOOD, GOOD): 50, (BAD, BAD): 50}, ["junk", "junk"], max_rounds=1
    )
    assert "not settled" in caplog.text
