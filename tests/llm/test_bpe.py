"""Tests for BPE encoding: parity with tiktoken, lossless round trips and incremental prefix table updates."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, write_documents
from touchline.llm import jobs
from touchline.llm.bpe import decode_batch, encode_batch
from touchline.llm.bpe_split import SPLIT_PATTERN
from touchline.llm.bpe_vocabulary import BatchEncoder, PrefixTable, Vocabulary

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(pattern=SPLIT_PATTERN):
    lines = map(
        bytes.split,
        Path(jobs.get_tokenizer_path(jobs.RANK_FILE)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(jobs.get_tokenizer_path(jobs.RANK_FILE))


def test_job_matches_tiktoken_and_round_trips(spark, tmp_path):
    rng = random.Random(10)
    encode = make_tiktoken_encoder()
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        "a" * 30_000,
        " " * 999 + "x",
        generate_prose(rng, 400_000),
        generate_prose(rng, 50),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "One")]
    expected = []
    for doc_id, text in rows:
        token_ids = encode(text or "")
        packed = struct.pack(f"<{len(token_ids)}I", *token_ids)
        digests = (
            hashlib.sha256(data).hexdigest() for data in (packed, (text or "").encode())
        )
        expected.append((doc_id, len(token_ids), *digests))
    assert_same_rows(
        collect_rows(jobs.bpe_round_trip(spark, write_documents(tmp_path, rows))),
        expected,
    )


def test_encode_batch_matches_tiktoken_on_random_texts(vocabulary):
    rng = random.Random(11)
    encode = make_tiktoken_encoder()
    alphabets = (
        "'''   \n\tsstrevmlld1é.!中\xa0\x1c\x85²",
        "aab",
        "0123",
        "theinr",
        [chr(n) for n in range(0x3100)],
    )
    texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(30)))
        for alphabet in alphabets
        for _ in range(1500)
    ]
    encoded = encode_batch(pa.array(texts).cast(pa.binary()), BatchEncoder(vocabulary))
    assert encoded.to_pylist() == list(map(encode, texts))


def test_prefix_table_matches_tiktoken_after_appends_and_edits(vocabulary):
    rng = random.Random(12)
    encode = make_tiktoken_encoder("(?s).+")
    text = generate_prose(rng, 400).encode("ascii", "ignore").decode()
    table = PrefixTable(vocabulary, text[:700].encode())
    table.append(text[700:].encode())
    assert all(
        table.tokens(length) == encode(text[:length])
        for length in range(0, len(text), 7)
    )
    for _ in range(60):
        start = rng.choice([0, len(text), rng.randrange(len(text))])
        end = min(len(text), start + rng.randrange(6))
        replacement = rng.choice(["", "e", " the", "ing and"])
        text = text[:start] + replacement + text[end:]
        assert table.replace(start, end, replacement.encode()) < 100
        assert table.tokens() == encode(text)


def test_decode_batch_skips_nulls_and_rejects_unknown_ids():
    vocabulary = Vocabulary(SINGLE_BYTE_RANKS | {b"ab": 256})
    decoded = decode_batch(
        pa.array([None, [], [256, None, 0xC3]], pa.list_(pa.int32())), vocabulary
    )
    assert decoded.field("decoded").to_pylist() == [b"", b"", b"ab\xc3"]
    with pytest.raises(ValueError, match="from 0 to 256"):
        decode_batch(pa.array([[257]]), vocabulary)


def test_vocabulary_rejects_token_unreachable_by_merges():
    with pytest.raises(ValueError, match="token 256 is not the merge"):
        Vocabulary(SINGLE_BYTE_RANKS | {b"abc": 256})


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert collect_rows(jobs.bpe_round_trip(spark, write_documents(tmp_path, []))) == []
