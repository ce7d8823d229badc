"""Approximate nearest neighbour search with a pivot permutation index (Amato and Savino 2008).

Nearby vectors rank a set of pivots by distance in a similar order. Each vector is added to the inverted file of each of
its nearest pivots, along with that pivot's position in its ranking. A query reads the inverted files of its own nearest
pivots, ranks vectors by Spearman's footrule distance, and reranks the top candidates by exact distance.

The index is hash-partitioned by ID into evenly sized shards, so popular pivots and heavily duplicated vectors do not
cause skew. Queries are sent to the shards in blocks, and only each shard's top-k results are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import make_binary_array, flatten_binary, counts_to_offsets
from touchline.llm.sampling import seeded_sample
from touchline.llm.working_tables import compact_scratch
from touchline.operators.ranking import top_n
from touchline.workspace import stage

N_PIVOTS = 1024
PREFIX_LENGTH = 128
SHARD_ROWS = 4096
# Blocks are replicated to every shard and shards to every block, so the shuffle is cheapest when their sizes are similar.
QUERY_BLOCK_ROWS = 8192
RERANK_SHARE = 0.1

_INVERTED_FILE_SCHEMA = "pivot int, members binary, places binary"
_RERANK_PER_NEIGHBOUR = 16
_SAMPLE_PER_PIVOT = 4


@dataclass(frozen=True)
class PermutationIndex:
    """A sharded permutation index. For each shard, ``entries`` has one row per vector and one per inverted file.

    In an inverted file, ``members`` holds indices into the shard's sorted IDs, and ``places`` holds the pivot's
    position in each member's prefix. Both are packed as the narrowest little-endian integers that fit.
    """

    pivots: np.ndarray
    prefix_length: int
    n_shards: int
    entries: DataFrame


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows as (vec_id, vector), deduplicated by ID. Other columns are ignored.

    A row is dropped if its ID is null, or if its vector is null, empty, all zeros or has a null or non-finite
    component. For duplicate IDs, the lexicographically smallest vector is kept. Single-precision vectors are only
    upcast inside tasks.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").alias("vector")
    )
    if ("vector", "array<float>") not in vectors.dtypes:
        vectors = vectors.withColumn("vector", F.col("vector").cast("array<double>"))
    is_valid = F.forall("vector", lambda x: F.abs(x) < math.inf) & F.exists(
        "vector", lambda x: x != 0
    )
    return (
        vectors.filter(F.isnotnull("vec_id") & is_valid)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def build_index(
    embeddings: DataFrame,
    n_pivots: int = N_PIVOTS,
    prefix_length: int = PREFIX_LENGTH,
    shard_rows: int = SHARD_ROWS,
    seed: int = 42,
) -> PermutationIndex:
    """Build an index of all valid vectors, which must have the same dimension.

    Pivots are selected from a seeded sample of ``4 * n_pivots`` vectors.
    """
    with compact_scratch(embeddings.sparkSession) as persist:
        vectors = stage(filter_valid_vectors(embeddings))
        (dim, n_vectors), *other_dims = vectors.groupBy(F.size("vector")).count().take(
            2
        ) or [(0, 0)]
        if other_dims:
            raise ValueError(
                "vectors of different lengths need an index each; see search_all_lengths"
            )
        sample = seeded_sample(vectors, ["vec_id"], _SAMPLE_PER_PIVOT * n_pivots, seed)
        pivots = _select_kmeanspp_pivots(
            _to_matrix(sample["vector"], dim), n_pivots, seed
        )
        prefix_length, n_shards = min(prefix_length, len(pivots)), max(
            1, math.ceil(n_vectors / shard_rows)
        )

        def with_inverted_files(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("vec_id")
            inverted_files = _build_inverted_files(
                _prefixes(_to_matrix(shard["vector"], dim), pivots, prefix_length),
                len(pivots),
            )
            inverted_files = inverted_files.append_column(
                "shard", pa.repeat(shard["shard"][0], len(inverted_files))
            )
            return pa.concat_tables([shard, inverted_files], promote_options="default")

        sharded = vectors.withColumn("shard", _hash_partition_id(n_shards))
        schema = f"{sharded.schema.toNullable().toDDL()}, {_INVERTED_FILE_SCHEMA}"
        entries = persist(
            sharded.groupBy("shard").applyInArrow(with_inverted_files, schema)
        )
    return PermutationIndex(pivots, prefix_length, n_shards, entries)


def search(
    index: PermutationIndex,
    queries: DataFrame,
    k: int = 10,
    rerank_share: float = RERANK_SHARE,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as (query_id, rank, vec_id, score).

    Queries that are invalid or do not match the index's dimension are skipped. The score is the exact Euclidean
    distance, with ties broken by the smaller ID. A vector with the same ID as the query is excluded.

    The top ``rerank_share`` of each shard by footrule distance, and at least ``16 * k`` vectors, are reranked, along
    with any within a small margin of that threshold, such as near-duplicates. With ``rerank_share=1`` the search is
    exact.
    """
    pivots = index.pivots
    prefix_length = index.prefix_length
    dim = index.pivots.shape[1]
    valid_queries = filter_valid_vectors(queries).filter(F.size("vector") == dim)
    n_blocks = max(1, math.ceil(valid_queries.count() / block_rows))

    def search_shard(block: pa.Table, entries: pa.Table) -> pa.Table:
        vector_rows, inverted_files = (
            entries.filter(entries[key].is_valid()).sort_by(key)
            for key in ("vec_id", "pivot")
        )
        results = {
            "query_id": [np.empty(0, int)],
            "vec_id": [np.empty(0, int)],
            "score": [np.empty(0)],
        }
        if len(block) and len(vector_rows):
            ids = vector_rows["vec_id"].to_numpy()
            vectors = _to_matrix(vector_rows["vector"], dim)
            query_vectors = _to_matrix(block["vector"], dim)
            footrules = _footrule_distances(
                _prefixes(query_vectors, pivots, prefix_length),
                inverted_files,
                len(ids),
            )
            rerank_depth = min(
                max(math.ceil(rerank_share * len(ids)), _RERANK_PER_NEIGHBOUR * k),
                len(ids) - 1,
            )
            for query_id, query_vector, footrule in zip(
                block["vec_id"].to_numpy(), query_vectors, footrules
            ):
                threshold = (
                    np.partition(footrule, rerank_depth)[rerank_depth] + prefix_length
                )
                candidates = np.flatnonzero((footrule <= threshold) & (ids != query_id))
                distances = np.sqrt(
                    np.square(vectors[candidates] - query_vector).sum(axis=1)
                )
                nearest = np.lexsort((candidates, distances))[:k]
                results["query_id"].append(np.full(len(nearest), query_id))
                results["vec_id"].append(ids[candidates[nearest]])
                results["score"].append(distances[nearest])
        return pa.table(
            {name: np.concatenate(chunks) for name, chunks in results.items()}
        )

    blocks = valid_queries.withColumn("block", _hash_partition_id(n_blocks)).withColumn(
        "shard", _explode_partition_ids(index.n_shards)
    )
    shards = index.entries.withColumn("block", _explode_partition_ids(n_blocks))
    cogrouped = blocks.groupBy("shard", "block").cogroup(
        shards.groupBy("shard", "block")
    )
    shard_top_k = cogrouped.applyInArrow(
        search_shard, "query_id long, vec_id long, score double"
    )
    return top_n(shard_top_k, ["query_id"], ["score", "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def search_by_dimension(
    embeddings: DataFrame, queries: DataFrame, k: int = 10
) -> DataFrame:
    """Build one index per query dimension and search each valid query against the matching index.

    Distance is undefined between vectors of different dimensions. Returns no rows if there are no queries or vectors.
    """
    embedding_dim = F.size("embedding")
    dims = [
        dim
        for (dim,) in queries.filter(embedding_dim > 0)
        .select(embedding_dim)
        .distinct()
        .collect()
    ] or [0]
    indexes = [build_index(embeddings.filter(embedding_dim == dim)) for dim in dims]
    return reduce(DataFrame.union, [search(index, queries, k) for index in indexes])


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ground-truth neighbours present in ``results``, or 1 if the ground truth is empty."""
    hits = ground_truth.join(
        results.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return hits.agg(
        F.coalesce(F.try_divide(F.count("hit"), F.count("*")), F.lit(1.0))
    ).first()[0]


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions))


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.lit(n_partitions - 1).cast("long"))
    )


def _to_matrix(vectors: pa.ChunkedArray, length: int) -> np.ndarray:
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy()
        .astype(float)
        .reshape(len(vectors), length)
    )


def _select_kmeanspp_pivots(sample: np.ndarray, n_pivots: int, seed: int) -> np.ndarray:
    """Select pivots by k-means++ seeding, because near-duplicate pivots would dominate every prefix."""
    rng = np.random.default_rng(seed)
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    while len(selected) < n_pivots and min_sq_distances.any():
        selected.append(np.argmax(min_sq_distances / rng.exponential(size=len(sample))))
        min_sq_distances = np.minimum(
            min_sq_distances, np.square(sample - sample[selected[-1]]).sum(axis=1)
        )
    return sample[np.array(selected, int)]


def _prefixes(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """Return each vector's permutation prefix: the indices of its ``length`` nearest pivots, nearest first."""
    # The vector's own squared norm is omitted because it does not affect the pivot ranking.
    distances = vectors @ (-2 * pivots.T)
    distances += np.square(pivots).sum(axis=1)
    nearest = np.argpartition(distances, length - 1, axis=1)[:, :length].astype(
        _min_unsigned_dtype(len(pivots))
    )
    return np.take_along_axis(
        nearest, np.argsort(np.take_along_axis(distances, nearest, 1), axis=1), 1
    )


def _build_inverted_files(prefixes: np.ndarray, n_pivots: int) -> pa.Table:
    """Build a shard's posting lists, adding each vector to the list of every pivot in its prefix."""
    n_vectors, prefix_length = prefixes.shape
    members, positions = np.divmod(
        np.argsort(prefixes.ravel(), kind="stable"), prefix_length
    )
    offsets = counts_to_offsets(np.bincount(prefixes.ravel(), minlength=n_pivots))
    postings = {
        "members": members.astype(_min_unsigned_dtype(n_vectors)),
        "places": positions.astype(_min_unsigned_dtype(prefix_length)),
    }
    packed = {
        name: make_binary_array(values, offsets * values.itemsize)
        for name, values in postings.items()
    }
    return pa.table({"pivot": np.arange(n_pivots, dtype=np.int32)} | packed)


def _footrule_distances(
    prefixes: np.ndarray, inverted_files: pa.Table, n_vectors: int
) -> Iterator[np.ndarray]:
    """Yield the Spearman footrule distances from each query prefix to every vector in the shard.

    A pivot missing from a prefix is assigned position ``prefix_length``, and a pivot's weight is ``prefix_length``
    minus its position. Starting from the distance between disjoint prefixes, each shared pivot subtracts twice the
    smaller of its two weights, so a query only needs the inverted files of its own pivots.
    """
    prefix_length = prefixes.shape[1]
    member_dtype = _min_unsigned_dtype(n_vectors)
    (members, offsets), (positions, _) = (
        flatten_binary(inverted_files[name].combine_chunks())
        for name in ("members", "places")
    )
    pivot_ids = np.repeat(
        inverted_files["pivot"].to_numpy(), np.diff(offsets) // member_dtype.itemsize
    )
    max_distance = prefix_length * (prefix_length + 1)
    weights = np.zeros(
        (len(inverted_files), n_vectors), _min_unsigned_dtype(max_distance)
    )
    weights[pivot_ids, members.view(member_dtype)] = prefix_length - positions.view(
        _min_unsigned_dtype(prefix_length)
    )
    query_weights = np.arange(prefix_length, 0, -1, dtype=weights.dtype)[
        :, None
    ].repeat(n_vectors, axis=1)
    for prefix in prefixes:
        overlap = weights[prefix]
        yield max_distance - 2 * np.minimum(overlap, query_weights, out=overlap).sum(
            axis=0, dtype=weights.dtype
        ).astype(np.int32)


def _min_unsigned_dtype(max_value: int) -> np.dtype:
    """Return the narrowest little-endian unsigned dtype that can hold ``max_value``."""
    return np.min_scalar_type(max_value).newbyteorder("<")
