"""Learn a token mapping between two tokenizers from a corpus, for transferring a model from one to the other.

Most aligned groups are exact matches (``twins``): one token on each side with identical bytes. The mapping from A id to
exact match is precomputed, so these are counted in vocabulary-sized vectors. Only the links of the remaining groups are
shuffled as pairs. Texts are tokenised once and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import make_list_array, counts_to_offsets, slice_by_size
from touchline.llm.columns import unique_column_name, encode_utf8
from touchline.llm.token_groups import ALIGNMENT_SCHEMA, TokenAligner
from touchline.llm.tokenizer_pair import TokenizerPair
from touchline.workspace import stage

MAX_BROADCAST_PAIRS = 2**20

_SLICE_BYTES = 2 * 2**20
_LINK_COLUMNS = ("twins", "twin_uses", "pairs", "pair_uses")
_SCORE_COLUMNS = ("n_best", "count_sum")


@dataclass(frozen=True)
class LinkCounts:
    """Document counts per link: a vector by A id for exact matches (``twins``), a staged table for other ``pairs``."""

    tokenizers: TokenizerPair
    twins: np.ndarray
    pairs: DataFrame

    def table(self) -> DataFrame:
        """Return (a_id, b_id, documents) for every pair of ids linked in at least one document."""
        a_ids = np.flatnonzero(self.twins)
        exact_matches = pa.table(
            {
                "a_id": a_ids,
                "b_id": self.tokenizers.twins[a_ids],
                "documents": self.twins[a_ids],
            }
        )
        return self.pairs.drop("pair").unionByName(
            self.pairs.sparkSession.createDataFrame(exact_matches)
        )

    def highest(self) -> np.ndarray:
        """Return the maximum link count for each A id."""
        return np.maximum(
            self.twins,
            _collect_vector(
                self.pairs.groupBy("a_id").max("documents"), len(self.twins)
            ),
        )


def align_documents(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Return one row of aligned tokens per (doc_id, text) row, including duplicates. Other columns are ignored.

    A encodes the text with a leading space, and B without. Special-token strings are treated as plain text. ``groups``
    lists the ids in the form ``a1,a2|b1;a3|b2,b3``. Every A token is linked to every B token in its group. ``twins``
    holds the A ids linked to their exact match, ``pairs`` the other links encoded as ``a * size of B + b``, and the
    ``uses`` columns their occurrence counts.

    A text has no tokens if it is null, empty, invalid UTF-8 or does not round-trip through both tokenizers. Long texts
    are not truncated and need on the order of a hundred bytes of memory per input byte. Empty input gives empty output.
    """

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(tokenizers)
        for batch in batches:
            for part in slice_by_size(batch["data"], _SLICE_BYTES):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][part]}
                    | aligner.align(batch["data"][part])
                )

    prefixed_text = F.when(
        F.col("text") != "", F.concat(F.lit(" "), F.try_validate_utf8("text"))
    )
    texts = documents.select("doc_id", encode_utf8(prefixed_text).alias("data"))
    return texts.mapInArrow(
        align_batches,
        f"{texts.drop('data').schema.toNullable().toDDL()}, {ALIGNMENT_SCHEMA}",
    )


def count_links(aligned: DataFrame, tokenizers: TokenizerPair) -> LinkCounts:
    """Count the documents that link each pair of ids, given the materialised output of ``align_documents``."""
    n_a = len(tokenizers.a_bytes)
    n_b = len(tokenizers.b_bytes)

    def count_exact_matches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_a, np.int64)
        for batch in batches:
            counts += np.bincount(batch["twins"].flatten().to_numpy(), minlength=n_a)
        yield pa.record_batch({"counts": make_list_array(counts, np.array([0, n_a]))})

    partition_counts = aligned.select("twins").mapInArrow(
        count_exact_matches, "counts array<long>"
    )
    exact_counts = (
        partition_counts.select(F.posexplode("counts"))
        .filter(F.col("col") > 0)
        .groupBy("pos")
        .sum("col")
    )
    pair_counts = (
        aligned.select(F.explode("pairs").alias("pair"))
        .groupBy("pair")
        .agg(F.count("*").alias("documents"))
    )
    decoded_pairs = pair_counts.selectExpr(
        "pair", f"pair div {n_b} AS a_id", f"pair % {n_b} AS b_id", "documents"
    )
    return LinkCounts(
        tokenizers, _collect_vector(exact_counts, n_a), stage(decoded_pairs)
    )


def score_links(
    aligned: DataFrame,
    counts: LinkCounts,
    max_broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Replace each row's link arrays with ``count_sum``, the sum of their counts, and ``n_best``.

    A link is best if it has the maximum count for its A id, including ties. Up to ``max_broadcast_pairs`` of the most
    frequent pairs are sent to every task and the rest are joined. This keeps hot keys out of the join and does not
    affect the result.
    """
    passthrough = aligned.drop(*_LINK_COLUMNS, *_SCORE_COLUMNS, "rare")
    score_batches = partial(
        _score_frequent_links,
        kept=passthrough.columns,
        twins=counts.twins,
        highest=counts.highest(),
        common=_collect_frequent_pairs(counts, max_broadcast_pairs),
        n_b=len(counts.tokenizers.b_bytes),
    )
    schema = f"{passthrough.schema.toDDL()}, n_best long, count_sum long, rare array<struct<pair:long,uses:long,top:long>>"
    row_id_col = unique_column_name(passthrough, "row")
    partial_scores = stage(
        aligned.mapInArrow(score_batches, schema).withColumn(
            row_id_col, F.monotonically_increasing_id()
        )
    )

    uses = F.col("uses")
    doc_count = F.col("documents")
    rare_by_row = (
        partial_scores.select(row_id_col, F.inline("rare"))
        .join(counts.pairs, "pair")
        .groupBy(row_id_col)
    )
    rare_scores = F.struct(
        F.sum(F.when(doc_count == F.col("top"), uses)), F.sum(uses * doc_count)
    )
    joined = partial_scores.drop("rare").join(
        rare_by_row.agg(rare_scores.alias("rare")), row_id_col, "left"
    )
    totals = {
        name: F.col(name) + F.zeroifnull(f"rare.col{i}")
        for i, name in enumerate(_SCORE_COLUMNS, start=1)
    }
    return joined.withColumns(totals).drop(row_id_col, "rare")


def _collect_vector(entries: DataFrame, size: int) -> np.ndarray:
    """Collect at most ``size`` rows of (A id, value) into a dense vector indexed by A id."""
    vector = np.zeros(size, np.int64)
    a_ids, values = (column.to_numpy() for column in entries.toArrow().columns)
    vector[a_ids] = values
    return vector


def _collect_frequent_pairs(
    counts: LinkCounts, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the most frequent pairs, sorted, and their document counts. A trailing sentinel exceeds every pair."""
    pairs = counts.pairs.withColumn("bar", F.floor(4 * F.log2("documents")))
    min_bin, cumulative_size = math.inf, 0
    for frequency_bin, bin_size in sorted(
        pairs.groupBy("bar").count().collect(), reverse=True
    ):
        if (cumulative_size := cumulative_size + bin_size) <= max_pairs:
            min_bin = frequency_bin
    frequent = (
        pairs.filter(F.col("bar") >= min_bin)
        .select("pair", "documents")
        .toArrow()
        .sort_by("pair")
    )
    return np.append(frequent["pair"], np.iinfo(np.int64).max), np.append(
        frequent["documents"], 0
    )


def _score_frequent_links(
    batches: Iterator[pa.RecordBatch],
    kept: list[str],
    twins: np.ndarray,
    highest: np.ndarray,
    common: tuple[np.ndarray, np.ndarray],
    n_b: int,
) -> Iterator[pa.RecordBatch]:
    """Score exact matches and frequent pairs, and list the ``rare`` pairs with their A id's maximum count (``top``)."""

    def sum_per_row(lists: pa.ListArray, values: np.ndarray) -> np.ndarray:
        return np.diff(
            counts_to_offsets(values)[
                counts_to_offsets(lists.value_lengths().to_numpy())
            ]
        )

    for batch in batches:
        a_ids, exact_uses, pairs, pair_uses = (
            batch[name].flatten().to_numpy() for name in _LINK_COLUMNS
        )
        indices, max_counts = np.searchsorted(common[0], pairs), highest[pairs // n_b]
        is_rare = common[0][indices] != pairs
        exact_counts = twins[a_ids]
        pair_counts = np.where(is_rare, 0, common[1][indices])
        weights = (
            (exact_counts == highest[a_ids], pair_counts == max_counts),
            (exact_counts, pair_counts),
        )
        scores = {
            name: sum_per_row(batch["twins"], exact_uses * exact_weights)
            + sum_per_row(batch["pairs"], pair_uses * pair_weights)
            for name, (exact_weights, pair_weights) in zip(_SCORE_COLUMNS, weights)
        }
        rare_pairs = pa.StructArray.from_arrays(
            [values[is_rare] for values in (pairs, pair_uses, max_counts)],
            ["pair", "uses", "top"],
        )
        rare_lists = make_list_array(
            rare_pairs, counts_to_offsets(sum_per_row(batch["pairs"], is_rare))
        )
        yield pa.record_batch(
            {name: batch[name] for name in kept} | scores | {"rare": rare_lists}
        )
