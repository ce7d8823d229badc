"""Encode and decode text with byte-level BPE, without a shuffle.

``bpe_split`` pre-tokenizes each text into pieces, which are encoded independently using the prefix tables in
``bpe_vocabulary``. Pieces are deduplicated within each slice of a few megabytes, so each is encoded once per slice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import (
    make_binary_array,
    flatten_binary,
    make_list_array,
    counts_to_offsets,
    slice_by_size,
    expand_ranges,
)
from touchline.llm.bpe_split import find_piece_boundaries
from touchline.llm.bpe_vocabulary import BatchEncoder, Vocabulary
from touchline.llm.columns import encode_utf8

_SLICE_BYTES = 2 * 2**20
_ROWS_PER_DECODE = 64


def with_token_ids(documents_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``token_ids`` column by tokenizing ``text``, without truncation.

    Null or empty text produces an empty array. Special tokens are not supported and are encoded as ordinary text.
    Invalid UTF-8 is replaced with U+FFFD. Rows are encoded independently, so duplicate rows get identical ids, and
    empty input produces empty output.
    """

    @F.arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(vocabulary)
        for texts in batches:
            for row_slice in slice_by_size(texts, _SLICE_BYTES):
                yield encode_batch(texts[row_slice], encoder)

    return documents_df.withColumn(
        "token_ids", encode_udf(encode_utf8(F.make_valid_utf8("text")))
    )


def decode(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token ids into a struct of ``decoded`` (the token bytes) and ``packed`` (the serialized ids).

    Ids are packed as little-endian unsigned 32-bit integers. A null list is treated as empty and null ids are skipped.
    An out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("decoded binary, packed binary")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for offset in range(0, len(id_lists), _ROWS_PER_DECODE):
                yield decode_batch(
                    id_lists[offset : offset + _ROWS_PER_DECODE], vocabulary
                )

    return decode_udf(token_ids)


def encode_batch(texts: pa.BinaryArray, encoder: BatchEncoder) -> pa.ListArray:
    """Encode a batch of UTF-8 texts as lists of token ids."""
    data, text_offsets = flatten_binary(texts)
    piece_offsets = find_piece_boundaries(data, text_offsets)
    pieces = make_binary_array(data, piece_offsets).dictionary_encode()
    tokens, token_offsets = encoder.encode(*flatten_binary(pieces.dictionary))

    dict_indices = pieces.indices.to_numpy()
    token_counts = np.diff(token_offsets)[dict_indices]
    ids = tokens[expand_ranges(token_offsets[dict_indices], token_counts)[1]]
    return make_list_array(
        ids,
        counts_to_offsets(token_counts)[np.searchsorted(piece_offsets, text_offsets)],
    )


def decode_batch(id_lists: pa.ListArray, vocabulary: Vocabulary) -> pa.StructArray:
    """Decode a batch of token id lists into the structs described in ``decode``."""
    flat_ids = id_lists.flatten()
    is_valid = flat_ids.is_valid().to_numpy(zero_copy_only=False)
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    ids = flat_ids.drop_null().to_numpy()
    offsets = counts_to_offsets(is_valid)[counts_to_offsets(lengths)]
    data, byte_offsets = vocabulary.spell(ids)
    fields = (
        make_binary_array(data, byte_offsets[offsets]),
        make_binary_array(ids.astype("<u4"), 4 * offsets),
    )
    return pa.StructArray.from_arrays(fields, names=["decoded", "packed"])
