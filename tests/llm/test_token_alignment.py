"""Test token alignment against a brute-force reference that tokenizes whole texts and enumerates every link."""

import hashlib
import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, write_documents
from touchline.llm import jobs
from touchline.llm.token_alignment import align_documents, count_links, score_links
from touchline.llm.token_groups import TokenAligner
from touchline.llm.tokenizer_pair import NO_EXACT_MATCH, TokenizerPair
from touchline.workspace import stage

# Synthetic texts that cover tokenizer edge cases.
AWKWARD = (
    *(
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "a\N{LOWER ONE EIGHTH BLOCK}b",
        "it's 'll",
        "1234567 3.14",
    ),
    *(
        " ",
        "ends ",
        "  two  spaces  ",
        "a\xa0 \xa0b\N{EM SPACE} \N{EM SPACE}c\x85 \n d",
        "tab\t \t x\r\n",
    ),
    *(
        "er" * 300,
        "=" * 999,
        "\N{BYTE ORDER MARK}\N{REPLACEMENT CHARACTER} \N{LATIN SMALL LIGATURE FI}",
    ),
)


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair.load(
        jobs.get_tokenizer_path(jobs.BYTE_MODEL),
        jobs.get_tokenizer_path(jobs.PIECE_MODEL),
    )


@pytest.fixture(scope="module")
def groups_of(pair):
    """Return a function that splits a text into alignment groups, each a pair of token ID lists."""
    a_model = Tokenizer.from_file(jobs.get_tokenizer_path(jobs.BYTE_MODEL))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(
        model_file=jobs.get_tokenizer_path(jobs.PIECE_MODEL)
    )
    vocabs = pair.a_bytes.to_pylist(), pair.b_bytes.to_pylist()

    def split_into_groups(text):
        encodings = (
            (
                a_model.encode(f" {text}", add_special_tokens=False).ids,
                b_model.encode(text),
            )
            if text
            else ([], [])
        )
        tokens = [
            [vocab[token_id] for token_id in ids]
            for ids, vocab in zip(encodings, vocabs)
        ]
        if any(b"".join(side) != f" {text}".encode() for side in tokens):
            return []
        end_offsets = [list(accumulate(map(len, side))) for side in tokens]
        shared_boundaries = set(end_offsets[0]) & set(end_offsets[1])
        groups_by_side = ([[]], [[]])
        for ids, offsets, groups in zip(encodings, end_offsets, groups_by_side):
            for token_id, end in zip(ids, offsets):
                groups[-1].append(token_id)
                groups += [[]] * (end in shared_boundaries)
        return list(zip(*groups_by_side))[:-1]

    return split_into_groups


def format_groups(groups) -> str:
    return ";".join(
        "|".join(",".join(map(str, ids)) for ids in group) for group in groups
    )


def reference_alignment(rows, groups_of):
    """Return the job's expected rows and the document frequency of each link."""
    groups_by_doc = [groups_of(text) for _, text in rows]
    links_by_doc = [
        [link for group in groups for link in product(*group)]
        for groups in groups_by_doc
    ]
    counts = Counter(link for links in links_by_doc for link in set(links))
    max_counts = defaultdict(int)
    expected = []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), groups, links in zip(rows, groups_by_doc, links_by_doc):
        token_counts = [sum(len(group[side]) for group in groups) for side in (0, 1)]
        scores = sum(counts[link] == max_counts[link[0]] for link in links), sum(
            counts[link] for link in links
        )
        digest = (
            hashlib.sha256(format_groups(groups).encode()).hexdigest() if groups else ""
        )
        expected.append(
            (doc_id, *token_counts, len(groups), len(links), *scores, digest)
        )
    return expected, counts


def test_exact_matches_have_equal_bytes_and_prefer_regular_pieces_to_byte_fallback(
    pair,
):
    a_bytes = pair.a_bytes.to_pylist()
    b_bytes = pair.b_bytes.to_pylist()
    b_vocab = set(b_bytes)
    for token, match_id in zip(a_bytes, pair.twins):
        assert (
            token not in b_vocab
            if match_id == NO_EXACT_MATCH
            else b_bytes[match_id] == token
        )
    assert {bytes([byte]) for byte in range(256)} | {b" the"} <= set(a_bytes) & b_vocab
    assert pair.twins[a_bytes.index(b"e")] > b_bytes.index(b"e")


def test_job_matches_brute_force_on_sample_and_edge_cases(
    spark, small_dir, tmp_path, groups_of
):
    sample = pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts = [
        *sample,
        *EDGE_CASE_TEXTS,
        *AWKWARD,
        generate_prose(random.Random(31), 60_000),
    ]
    rows = [
        *enumerate(texts),
        (None, texts[0]),
        (1, texts[1]),
        (1, "Another text under a used id."),
    ]
    result_df = jobs.tokenizer_alignment(spark, write_documents(tmp_path, rows))
    assert [dtype for _, dtype in result_df.dtypes] == ["bigint"] * 7 + ["string"]
    assert_same_rows(collect_rows(result_df), reference_alignment(rows, groups_of)[0])


@pytest.mark.parametrize("broadcast_pairs", [0, 60])
def test_counts_and_scores_are_exact_when_few_pairs_are_broadcast(
    spark, pair, groups_of, broadcast_pairs
):
    rng = random.Random(32)
    rows = list(
        enumerate(
            [*AWKWARD, *EDGE_CASE_TEXTS, *[generate_prose(rng, 40) for _ in range(30)]]
        )
    )
    expected, expected_counts = reference_alignment(rows, groups_of)
    aligned_df = stage(align_documents(documents(spark, rows), pair).drop("groups"))
    counts = count_links(aligned_df, pair)
    assert {
        (a_id, b_id): count for a_id, b_id, count in collect_rows(counts.table())
    } == expected_counts
    assert all(pair.twins[row.a_id] != row.b_id for row in counts.pairs.collect())
    assert_same_rows(
        collect_rows(score_links(aligned_df, counts, broadcast_pairs)),
        [row[:-1] for row in expected],
    )


def test_per_word_encoding_matches_whole_text_encoding(pair, groups_of):
    rng = random.Random(33)
    aligner = TokenAligner(pair)
    whitespace = (
        "\n\t\x1c\x85\xa0\N{OGHAM SPACE MARK}\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}"
        + " " * 8
    )
    alphabet = "ab'sé中😀1.=" + whitespace
    for _ in range(6):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(1, 14))) for _ in range(500)
        ]
        actual = aligner.align(pa.array([f" {text}".encode() for text in texts]))[
            "groups"
        ]
        assert actual.to_pylist() == [format_groups(groups_of(text)) for text in texts]


def test_long_run_without_shared_boundary_is_linked_by_distinct_ids(pair, groups_of):
    texts = ["x" + unit * 100_000 for unit in ("=", "ha", "er")]
    result = TokenAligner(pair).align(pa.array([f" {text}".encode() for text in texts]))
    link_counts = [
        sum(len(a_ids) * len(b_ids) for a_ids, b_ids in groups_of(text))
        for text in texts
    ]
    assert max(link_counts) > 10**7 and result["n_links"].tolist() == link_counts
    assert [
        sum(exact.as_py() + inexact.as_py())
        for exact, inexact in zip(result["twin_uses"], result["pair_uses"])
    ] == link_counts
    assert len(result["pairs"].flatten()) < 200


def test_invalid_utf8_produces_no_tokens(spark, pair):
    invalid_df = spark.sql("SELECT 1L AS doc_id, string(x'61FF62') AS text")
    assert collect_rows(
        align_documents(invalid_df, pair).select("n_a", "n_b", "groups")
    ) == [(0, 0, "")]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(jobs.tokenizer_alignment(spark, write_documents(tmp_path, [])))
        == []
    )
