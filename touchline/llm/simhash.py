"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints within ``radius`` bits differ in at most ``radius`` of any set of disjoint bit fields, so they share a
bucket for some combination of the remaining fields (Manku, Jain and Das Sarma 2007). Buckets are searched with the
bit-sliced comparison in ``bit_planes``. Fingerprints are deduplicated first, a bucket that is too large for one task is
split into tiles that are compared pairwise, and each task emits only enough edges to keep its components connected.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from touchline.llm import sieve
from touchline.llm.batches import run_start_mask
from touchline.llm.bit_planes import BITS, unpack_bits, find_hamming_pairs
from touchline.llm.columns import (
    ColumnStash,
    digest,
    null_safe_key,
    unique_column_name,
    encode_utf8,
)
from touchline.llm.components import find_connected_components, merge_labels
from touchline.operators.joins import lookup
from touchline.operators.ranking import first_per_key
from touchline.workspace import scratch, stage

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
HASH_SEED = 42
TILE_SIZE = 2048

_SHINGLE_BATCH_SIZE = 2**15


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, seed: int = HASH_SEED
) -> DataFrame:
    """Add the 64-bit SimHash ``fingerprint`` of each ``text`` as a long.

    A bit is set if it is set in the XXH64 hashes of more than half the word shingles, counting duplicates and after
    ASCII lowercasing. A text with too few words forms a single shingle. A null text, or one without words, has
    fingerprint 0. Long texts are not truncated. Empty input gives empty output.
    """

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        values = (_compute_simhash(text.as_py(), shingle_words, seed) for text in texts)
        return pa.array(np.fromiter(values, np.int64, len(texts)))

    return documents.withColumn("fingerprint", simhash_udf(encode_utf8("text")))


def with_component(
    documents: DataFrame, radius: int = MAX_BIT_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` and ``is_first`` to rows that have a ``doc_id`` and a ``fingerprint``.

    The id is the smallest ``doc_id`` reachable through edges of Hamming distance at most ``radius``. It is null only if
    every id in the component is null. ``is_first`` marks exactly one row with that id per component, even if rows are
    duplicated. A null fingerprint is treated as 0.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the radius must be from 0 to {BITS - 1}")
    row_id_col, key_col, first_col = (
        unique_column_name(documents, name) for name in ("row", "key", "first")
    )
    numbered = stage(
        documents.withColumns(
            {
                key_col: F.coalesce("fingerprint", F.lit(0)),
                row_id_col: F.monotonically_increasing_id(),
            }
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id").alias("no_id"),
        "doc_id",
        F.col(key_col).alias("key"),
        F.col(row_id_col).alias("row"),
    )
    with scratch() as keep:
        nodes = stage(
            numbered.groupBy(F.col(key_col).alias("node")).agg(
                F.min(sort_key).alias("first")
            )
        )
        roots = find_connected_components(
            find_spanning_edges(
                nodes.select(F.col("node").alias("fingerprint")), radius, tile_size
            )
        )
        nodes_with_root = stage(
            nodes.join(roots, "node", "left").withColumn(
                "root", F.coalesce("root", "node")
            )
        )
        representatives = stage(
            nodes_with_root.groupBy("root").agg(F.min("first").alias("first"))
        )
        components = keep(
            nodes_with_root.drop("first")
            .join(representatives, "root")
            .select("node", "first")
        )

    joined = lookup(numbered, components.toDF(key_col, first_col), [key_col])
    new_columns = {
        "component_id": F.col(first_col)["doc_id"],
        "is_first": F.col(first_col)["row"] == F.col(row_id_col),
    }
    return joined.withColumns(new_columns).drop(row_id_col, key_col, first_col)


def first_of_each_group(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    radius: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Remove near duplicates, keeping one row with the smallest ``doc_id`` per group. No columns are added.

    A row is shuffled only if its id may match that of a dropped row.
    """
    stash = ColumnStash(documents, "doc_id", "text")
    row_key = F.concat(digest("text"), encode_utf8(null_safe_key("doc_id"))).alias(
        "identity"
    )
    with scratch() as keep:
        fingerprinted = with_fingerprint(stash.rows, shingle_words).select(
            row_key, "doc_id", "fingerprint"
        )
        dedup_flags = keep(
            with_component(fingerprinted, radius).select(
                "identity", "doc_id", "is_first"
            )
        )
    unmatched, candidates = sieve.split(
        stash.rows, F.col("doc_id"), dedup_flags.filter("NOT is_first").select("doc_id")
    )
    tiebreaker = F.to_json(F.struct(*candidates.drop("text").columns))
    deduplicated = first_per_key(
        candidates.select("*", row_key), ["identity"], [tiebreaker]
    )
    representatives = deduplicated.join(
        dedup_flags.filter("is_first").select("identity"), "identity"
    )
    return stash.restore(unmatched).union(stash.restore(representatives))


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values that give the same components as all pairs within radius."""
    masks = compute_bucket_masks(fingerprints.count(), radius, tile_size)
    fingerprint = F.col("fingerprint")
    bucketed = fingerprints.select(
        fingerprint, F.explode(F.lit(masks).cast("array<long>")).alias("mask")
    ).select(
        fingerprint,
        F.xxhash64("mask", fingerprint.bitwiseAND(F.col("mask"))).alias("bucket"),
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = lookup(
        bucketed, stage(tile_counts.filter("tiles > 1")), ["bucket"], "left"
    ).fillna({"tiles": 1})
    tile_pairs = tiled.select(
        "*",
        F.pmod(F.xxhash64(fingerprint), "tiles").alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
    )
    cell = F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
    cells = (
        tile_pairs.select(cell.alias("cell"), fingerprint)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    return cells.mapInArrow(
        partial(_link_within_cells, radius=radius), "left long, right long"
    )


def compute_bucket_masks(n_fingerprints: int, radius: int, tile_size: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius are equal under at least one mask.

    More fields give more and wider masks, so this uses the fewest that keep the average bucket well within one tile.
    """
    target_bits = math.log2(max(1, 8 * n_fingerprints / tile_size))
    field_counts = range(radius + 1, min(radius + 4, BITS) + 1)
    n_fields = next(
        (n for n in field_counts if BITS * (n - radius) / n >= target_bits),
        field_counts[-1],
    )
    fields = [
        sum(1 << bit for bit in range(field, BITS, n_fields))
        for field in range(n_fields)
    ]
    masks = [sum(subset) for subset in combinations(fields, n_fields - radius)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *[
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            ]
        ),
    )
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    for hashes in batched(
        map(xxh64_intdigest, shingles, repeat(seed)), _SHINGLE_BATCH_SIZE
    ):
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.uint16)
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]


def _link_within_cells(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Link each fingerprint to the first of its component within its cell (tile pair). Input must be sorted by cell."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in batches:
        cells = np.append(cells, batch["cell"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _links(cells[:last_cell_start], fingerprints[:last_cell_start], radius)
        cells = cells[last_cell_start:]
        fingerprints = fingerprints[last_cell_start:]
    yield _links(cells, fingerprints, radius)


def _links(cells: np.ndarray, fingerprints: np.ndarray, radius: int) -> pa.RecordBatch:
    order = np.lexsort((fingerprints, np.cumsum(run_start_mask(cells))))
    fingerprints = fingerprints[order]
    labels = np.arange(len(cells))
    for left, right in find_hamming_pairs(
        fingerprints.view(np.uint64),
        np.searchsorted(cells, cells, side="right"),
        radius,
    ):
        labels = merge_labels(labels, left, right)
    is_non_root = labels != np.arange(len(cells))
    return pa.record_batch(
        {"left": fingerprints[is_non_root], "right": fingerprints[labels[is_non_root]]}
    )
