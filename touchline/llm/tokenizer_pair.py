"""Encode the same bytes with two tokenizers: A, a byte-level BPE, and B, a SentencePiece model that prepends a space.

In neither tokenizer can a token span a word and the space after it. Each task therefore encodes a distinct word once
and serves later occurrences from a cache.
"""

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from touchline.llm.batches import make_binary_array, flatten_binary, counts_to_offsets
from touchline.llm.bpe import encode_batch
from touchline.llm.bpe_vocabulary import BatchEncoder, Vocabulary

NO_EXACT_MATCH = -1

_SENTENCEPIECE_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_BYTES = 2**26


@dataclass(frozen=True)
class TokenizerPair:
    """Both models and the bytes of each token. ``twins`` maps each A id to the B id with identical bytes, if any."""

    a_model: Vocabulary
    b_model: bytes
    a_bytes: pa.BinaryArray
    b_bytes: pa.BinaryArray
    twins: np.ndarray

    @classmethod
    def load(cls, a_path: str, b_path: str) -> "TokenizerPair":
        """Load a ``tokenizers`` JSON file and a SentencePiece model."""
        ranks = _parse_bpe_ranks(json.loads(Path(a_path).read_bytes()))
        b_model = Path(b_path).read_bytes()
        processor = SentencePieceProcessor(model_proto=b_model)
        a_bytes = sorted(ranks, key=ranks.get)
        b_bytes = _get_piece_bytes(processor)
        if any(b" " in piece.lstrip(b" ") for piece in b_bytes):
            raise ValueError(f"{b_path} has pieces that span words")
        # Byte fallback is never used for a byte that has a regular piece, so the regular piece takes precedence.
        b_id_by_bytes = {
            b_bytes[b_id]: b_id
            for b_id in sorted(range(len(b_bytes)), key=processor.is_byte, reverse=True)
        }
        exact_matches = np.array(
            [b_id_by_bytes.get(token, NO_EXACT_MATCH) for token in a_bytes], np.int32
        )
        return cls(
            Vocabulary(ranks),
            b_model,
            pa.array(a_bytes, pa.binary()),
            pa.array(b_bytes, pa.binary()),
            exact_matches,
        )


class PairEncoder:
    """Encodes a task's texts with both tokenizers, using a bounded cache of encoded words."""

    def __init__(self, pair: TokenizerPair):
        self._pair = pair
        self._a = BatchEncoder(pair.a_model)
        self._b = SentencePieceProcessor(model_proto=pair.b_model)
        self._final_space = self._b.encode("a ")[len(self._b.encode("a")) :]
        self._known = self._nothing_known()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated A ids, concatenated B ids and byte offsets of UTF-8 texts that start with a space.

        A text that does not round-trip exactly through both tokenizers is treated as empty.
        """
        data, text_offsets = flatten_binary(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = make_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._places(words.dictionary)[words.indices.to_numpy()]

        first_words = np.searchsorted(word_offsets, text_offsets)
        is_lossless = (
            np.diff(
                counts_to_offsets(
                    self._known["misspelt"].to_numpy(zero_copy_only=False)[
                        cache_indices
                    ]
                )[first_words]
            )
            == 0
        )
        cache_indices = cache_indices[np.repeat(is_lossless, np.diff(first_words))]
        a_ids, b_ids = (
            self._known[side].take(cache_indices).flatten().to_numpy() for side in "ab"
        )
        return a_ids, b_ids, counts_to_offsets(np.diff(text_offsets) * is_lossless)

    def _places(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        if (
            len(self._known) > _MAX_CACHED_WORDS
            or self._known.nbytes > _MAX_CACHED_BYTES
        ):
            self._known = self._nothing_known()
        indices = (
            pc.index_in(words, self._known["word"]).fill_null(-1).to_numpy().copy()
        )
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._known) + np.arange(len(new_words))
        self._known = pa.concat_batches([self._known, self._encoded(new_words)])
        return indices

    def _nothing_known(self) -> pa.RecordBatch:
        return self._encoded(pa.array([], pa.binary()))

    def _encoded(self, words: pa.BinaryArray) -> pa.RecordBatch:
        stripped_words = [word[1:] for word in words.cast(pa.string()).to_pylist()]
        piece_ids = (
            self._b.encode(stripped_words, num_threads=1) if stripped_words else []
        )
        a_ids = encode_batch(words, self._a)
        b_ids = pa.array(
            [ids or self._final_space for ids in piece_ids], pa.list_(pa.int32())
        )
        mismatches = [
            pc.not_equal(_decode_to_bytes(*side), words)
            for side in ((a_ids, self._pair.a_bytes), (b_ids, self._pair.b_bytes))
        ]
        return pa.record_batch(
            {"word": words, "a": a_ids, "b": b_ids, "misspelt": pc.or_(*mismatches)}
        )


def _parse_bpe_ranks(config: dict) -> dict[bytes, int]:
    """Map each non-special token of a tokenizer file to its id. Ids must cover the bytes first, then the merges."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    preprocessing = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
        config["normalizer"],
    )
    merge_ids = [
        model["vocab"].get("".join(parts).replace(" ", "")) for parts in model["merges"]
    ]
    if preprocessing != ("ByteLevel", True, None) or merge_ids != list(
        range(256, 256 + len(merge_ids))
    ):
        raise ValueError(
            "A must be a plain byte-level BPE whose ids follow the order of its merges"
        )
    # In the vocabulary, visible Latin-1 characters map to themselves and other bytes to code points from U+0100 on.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in model["vocab"].items()
        if rank < 256 + len(merge_ids)
    }


def _get_piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes of each piece, indexed by id. Byte-fallback pieces have the form ``<0x0A>``."""
    pieces = model.id_to_piece(list(range(model.get_piece_size())))
    return [
        (
            bytes.fromhex(piece[3:5])
            if model.is_byte(piece_id)
            else piece.replace(_SENTENCEPIECE_SPACE, " ").encode()
        )
        for piece_id, piece in enumerate(pieces)
    ]


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of all texts and of each space that is guaranteed not to follow other whitespace."""
    spaces = np.flatnonzero(data == ord(" "))
    last, second_last, third_last = (
        data.take(spaces - distance, mode="clip") for distance in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace has a lead byte of C2 or E1 to E3.
    may_follow_whitespace = (
        (last <= ord(" "))
        | (second_last == 0xC2)
        | ((third_last >= 0xE1) & (third_last <= 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[~may_follow_whitespace]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _decode_to_bytes(ids: pa.ListArray, token_bytes: pa.BinaryArray) -> pa.BinaryArray:
    data, offsets = flatten_binary(token_bytes.take(ids.values))
    return make_binary_array(data, offsets[ids.offsets.to_numpy()])
