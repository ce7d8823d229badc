"""Find repeated substrings that have many words but few bytes, which a search by minimum byte length would miss.

This is a seed-and-extend search. The seed, or *stem*, of a word n-gram runs from the last byte of its first word to the
first byte of its last word, so equal strings have equal stems regardless of context. Only short stems are extracted,
and only duplicated ones are extended, byte by byte on either side, to find the boundaries of the repeat. Strings are
compared by 64-bit hashes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from touchline.llm.columns import digest, encode_utf8
from touchline.workspace import scratch, stage

# ``before`` and ``after`` hold the context bytes that a stem can be extended into.
_STEM_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "hash": pa.int64(),
        "before": pa.binary(),
        "after": pa.binary(),
    }
)


def find_short_repeats(documents: DataFrame, words: int, length: int) -> DataFrame:
    """Return (digest, start, end) byte ranges of repeats with at least ``words`` words but under ``length`` bytes.

    Ranges within a text may overlap, and may also cover parts of longer repeats.
    """
    start, end = F.col("start"), F.col("end")

    def extend_left(n_bytes: Column) -> Column:
        extended_hash = F.xxhash64(
            "hash", F.lit("before"), F.substring("before", -n_bytes, n_bytes)
        )
        return F.struct(
            (start - n_bytes).alias("start"), end, extended_hash.alias("hash")
        )

    def extend_right(n_bytes: Column) -> Column:
        extended_hash = F.xxhash64(
            "hash", F.lit("after"), F.substring("after", 1, n_bytes)
        )
        return F.struct(
            start, (end + n_bytes).alias("end"), extended_hash.alias("hash")
        )

    extensions = F.concat(
        F.transform(F.sequence(F.lit(0), F.length("before")), extend_left),
        F.transform(F.sequence(F.lit(0), F.length("after")), extend_right),
    )
    texts = documents.select(
        digest("text").alias("digest"), encode_utf8("text").alias("data")
    )
    with scratch() as materialise:
        stems = stage(
            texts.mapInArrow(
                partial(_extract_stem_batches, words=words, length=length),
                from_arrow_schema(_STEM_SCHEMA),
            )
        )
        extended = stage(
            _filter_duplicate_hashes(stems).select(
                "digest", start.alias("stem"), F.inline(extensions)
            )
        )
        max_ranges = (
            _filter_duplicate_hashes(extended)
            .groupBy("digest", "stem")
            .agg(F.min(start).alias("start"), F.max(end).alias("end"))
        )
        return materialise(max_ranges.drop("stem"))


def _filter_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` occurs more than once. Spark can only split a skewed join if the counts are staged."""
    duplicate_hashes = stage(
        df.groupBy("hash").count().where(F.col("count") > 1).select("hash")
    )
    return df.join(duplicate_hashes, "hash", "left_semi")


def _extract_stem_batches(
    batches: Iterator[pa.RecordBatch], words: int, length: int
) -> Iterator[pa.RecordBatch]:
    texts = (
        (key.as_py(), data.as_py())
        for batch in batches
        for key, data in zip(batch["digest"], batch["data"])
    )
    stems = (
        (key, *stem) for key, data in texts for stem in _iter_stems(data, words, length)
    )
    for rows in batched(stems, 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=_STEM_SCHEMA)


def _iter_stems(
    data: bytes, words: int, length: int
) -> Iterator[tuple[int, int, int, bytes, bytes]]:
    """Yield a text's stems under ``length`` bytes, with context that stops short of that length or another word."""
    byte_values = np.frombuffer(b" " + data + b" ", np.uint8)
    is_space = (byte_values == 0x20) | ((byte_values >= 0x09) & (byte_values <= 0x0D))
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    for i in np.flatnonzero(starts[words - 1 :] - ends[: 1 - words] + 2 < length):
        start = int(ends[i]) - 1
        end = int(starts[i + words - 1]) + 1
        min_start = max(ends[i - 1] if i else 0, end - length + 1)
        max_end = min(
            starts[i + words] if i + words < len(starts) else len(data),
            start + length - 1,
        )
        yield start, end, xxh3_64_intdigest(data[start:end]) - 2**63, data[
            min_start:start
        ], data[end:max_end]
