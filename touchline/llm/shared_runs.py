"""Flag texts that share a word n-gram with another text, regardless of its length in bytes.

Match positions are not reported, so this needs only one shuffle, of a 64-bit hash per word. Each task resolves overlaps
among its own texts and deduplicates hashes map-side, so a passage that appears in every document does not cause skew.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from touchline.llm.batches import make_list_array, run_start_mask, slice_by_size
from touchline.llm.columns import null_to_empty
from touchline.llm.working_tables import compact_scratch, limit_batch_size

BUCKET_BYTES = 12 * 2**20

_BUCKETED_SCHEMA = "bucket long, runs array<long>, keys array<long>"
_NO_TEXT_KEY = 0
_SLICE_BYTES = 4 * 2**20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def text_key(text: Column | str) -> Column:
    """Return the 64-bit hash that identifies a text in the output of ``find_overlapping_texts``."""
    return F.xxhash64(null_to_empty(text))


def find_overlapping_texts(
    documents: DataFrame,
    words: int,
    asked: Column | bool = True,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the ``key`` of each ``text`` that shares ``words`` consecutive words with another row, even a duplicate.

    Whitespace between words is ignored. Null, empty and shorter texts never match, and long texts are not truncated.
    Each task compares the hashes of about ``bucket_bytes`` of text.

    Rows where ``asked`` is false are matched against but not reported. Excluding known duplicates this way avoids
    emitting them from every bucket.
    """
    spark = documents.sparkSession
    key = F.when(F.lit(asked), text_key("text")).otherwise(_NO_TEXT_KEY)
    texts = documents.select(key.alias("key"), null_to_empty("text").alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_bytes / bucket_bytes)
    )
    bucketed = texts.mapInArrow(
        partial(_bucket_ngram_hashes, words=words, buckets=buckets), _BUCKETED_SCHEMA
    )
    with limit_batch_size(spark, _SLICE_BYTES), compact_scratch(spark) as keep:
        return keep(
            bucketed.groupBy("bucket")
            .applyInArrow(_find_overlaps_in_bucket, "key long")
            .distinct()
        )


def _bucket_ngram_hashes(
    batches: Iterator[pa.RecordBatch], words: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[part]
        for batch in batches
        for part in slice_by_size(batch["text"], _SLICE_BYTES)
    ):
        hashes, text_indices = _hash_ngrams(chunk["text"], words)
        order = np.argsort(hashes)
        is_first = run_start_mask(hashes[order])
        sorted_text_indices = text_indices[order]
        matches = np.flatnonzero(~is_first & run_start_mask(sorted_text_indices))
        keys, distinct_indices = chunk["key"].to_numpy(), np.sort(order[is_first])
        # Emit the key of each locally matched text twice as a synthetic n-gram hash, so that its bucket reports it.
        matched_keys = np.unique(
            keys[
                np.append(
                    sorted_text_indices[matches], sorted_text_indices[matches - 1]
                )
            ]
        ).repeat(2)
        unmatched_keys = np.where(np.isin(keys, matched_keys), _NO_TEXT_KEY, keys)
        hashes, keys = np.append(hashes[distinct_indices], matched_keys), np.append(
            unmatched_keys[text_indices[distinct_indices]], matched_keys
        )

        bucket, order = np.divmod(
            np.sort(hashes % buckets << 32 | np.arange(len(hashes))), 2**32
        )
        offsets = np.flatnonzero(np.append(run_start_mask(bucket), True))
        list_columns = {
            name: make_list_array(values[order], offsets)
            for name, values in (("runs", hashes), ("keys", keys))
        }
        yield pa.record_batch({"bucket": bucket[offsets[:-1]]} | list_columns)


def _hash_ngrams(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and text index of every n-gram of ``length`` words. Hashes are built by doubling the window."""
    word_lists = pc.ascii_split_whitespace(texts)
    is_nonempty = pc.not_equal(word_lists.flatten(), "")
    words = (
        word_lists.flatten().filter(is_nonempty).cast(pa.binary()).dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxh3_64_intdigest, words.dictionary.to_pylist()), np.uint64
    )[words.indices.to_numpy()]
    window_size = 1
    while window_size < length:
        shift = min(window_size, length - window_size)
        mixed = hashes * _GOLDEN_RATIO
        hashes = (mixed ^ mixed >> 32)[:-shift] + hashes[shift:]
        window_size = window_size + shift
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    in_one_text = text_indices[: len(hashes)] == text_indices[length - 1 :]
    return hashes[in_one_text].view(np.int64), text_indices[length - 1 :][in_one_text]


def _find_overlaps_in_bucket(bucket: pa.Table) -> pa.Table:
    hashes, keys = (
        pc.list_flatten(bucket[name]).to_numpy() for name in ("runs", "keys")
    )
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(~run_start_mask(hashes[order]))
    return pa.table(
        {
            "key": np.setdiff1d(
                keys[order[np.append(duplicates, duplicates - 1)]], [_NO_TEXT_KEY]
            )
        }
    )
