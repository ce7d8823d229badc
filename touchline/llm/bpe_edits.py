"""Incrementally update tokenized text after an append or edit, re-encoding only the affected words.

The split pattern always ends a piece where whitespace follows a non-whitespace character, regardless of context.
Prefix tables are independent per piece, so only those between the nearest such boundaries around an edit are rebuilt.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import counts_to_offsets, slice_by_size
from touchline.llm.bpe import encode_batch
from touchline.llm.bpe_vocabulary import BatchEncoder, Vocabulary
from touchline.llm.columns import null_to_empty, expand_struct

_NEXT_BOUNDARY = re.compile(r"\S(?=[ \t\r\n])")
_LAST_BOUNDARY = re.compile(f"(?s).*{_NEXT_BOUNDARY.pattern}")
_SLICE_BYTES = 2 * 2**20


def apply_text_edit(
    encoded_df: DataFrame,
    vocabulary: Vocabulary,
    replacement: Column | str,
    start: Column | int | None = None,
    end: Column | int | None = None,
) -> DataFrame:
    """Replace characters ``[start, end)`` of ``text`` with the ``replacement`` column and update ``token_ids``.

    The input must come from ``with_token_ids`` with the same vocabulary. The resulting ids match a full re-encode of
    the new text. Positions are zero-based and clamped to the text. A null position means the end of the text, so the
    default is to append. If ``end`` is before ``start``, the replacement is inserted. A null text or replacement is
    treated as empty. A text whose ids are null or inconsistent with its byte length is fully re-encoded. Rows are
    edited independently, and other columns pass through unchanged.
    """

    @F.arrow_udf("text string, token_ids array<int>")
    def edit_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BatchEncoder(vocabulary)
        for rows in batches:
            for row_slice in slice_by_size(rows.field("text"), _SLICE_BYTES):
                yield _edit_batch(rows[row_slice], encoder)

    text = F.make_valid_utf8(null_to_empty("text"))
    clamped_start = F.greatest(F.least(F.lit(start), F.length(text)), F.lit(0))
    fields = {
        "text": text,
        "token_ids": F.coalesce(F.array_compact("token_ids"), F.array()),
        "start": clamped_start,
        "end": F.greatest(F.least(F.lit(end), F.length(text)), clamped_start),
        "replacement": F.make_valid_utf8(null_to_empty(replacement)),
    }
    return expand_struct(
        encoded_df,
        edit_udf(F.struct(*[value.alias(name) for name, value in fields.items()])),
    )


def _edit_batch(rows: pa.StructArray, encoder: BatchEncoder) -> pa.StructArray:
    texts, heads, spans, tails = zip(
        *[_split_around_edit(row, encoder.vocabulary) for row in rows]
    )
    reencoded = encode_batch(pa.array(spans, pa.binary()), encoder)
    ids = [
        np.concatenate((head, span.values.to_numpy(), tail))
        for head, span, tail in zip(heads, reencoded, tails)
    ]
    return pa.StructArray.from_arrays(
        [pa.array(texts), pa.array(ids, pa.list_(pa.int32()))], ["text", "token_ids"]
    )


def _split_around_edit(
    row: pa.StructScalar, vocabulary: Vocabulary
) -> tuple[str, np.ndarray, bytes, np.ndarray]:
    """Return the edited text, the unchanged leading ids, the bytes to re-encode, and the unchanged trailing ids."""
    text, start, end, replacement = (
        row[name].as_py() for name in ("text", "start", "end", "replacement")
    )
    edited = text[:start] + replacement + text[end:]
    ids = row["token_ids"].values.to_numpy()
    byte_offsets = counts_to_offsets(vocabulary.sizes[ids])
    if byte_offsets[-1] != len(text.encode()):
        return edited, ids[:0], edited.encode(), ids[:0]
    left = match.end() if (match := _LAST_BOUNDARY.match(text, 0, start)) else 0
    right = match.end() if (match := _NEXT_BOUNDARY.search(text, end)) else len(text)
    head_end, tail_start = np.searchsorted(
        byte_offsets, [len(text[:pos].encode()) for pos in (left, right)]
    )
    return (
        edited,
        ids[:head_end],
        (text[left:start] + replacement + text[end:right]).encode(),
        ids[tail_start:],
    )
