"""Measure how far each source's term distribution diverges from those of the other sources in its language.

A *group* is a (language, source) pair. It assigns each retained term of the language a smoothed probability ``p``,
stored as an integer scaled by ``SCALE``. Its divergence from a group with probabilities ``q`` is ``(p - q) ** 2 // q``
summed over all terms: a chi-squared divergence in exact integer arithmetic. Within a group the probability depends only
on the count, so it identifies the count's *level*. Divergences can therefore be computed from the contingency table of
two groups' levels, which ``level_products`` builds for all pairs at once without enumerating terms per pair.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.batches import (
    make_binary_array,
    flatten_binary,
    counts_to_offsets,
    run_start_mask,
    slice_by_size,
)
from touchline.llm.columns import null_to_empty, encode_utf8
from touchline.llm.level_products import CELLS_SCHEMA, count_contingency_cells
from touchline.llm.working_tables import compact_scratch, limit_batch_size
from touchline.operators.joins import lookup
from touchline.operators.ranking import top_n

SCALE = 10**9
MIN_DOCUMENTS = 3
TOP_TERMS = 200
# Each task holds the levels of about TILE_TERMS terms for two panels of PANEL_GROUPS groups.
TILE_TERMS = 2**15
PANEL_GROUPS = 64

_GROUP_KEY = ["lang", "source"]
_SLICE_BYTES = 16 * 2**20
# Byte lookup table that lowercases A-Z and maps all non-letter ASCII to a space.
_NORMALIZATION_TABLE = np.frombuffer(
    re.sub(rb"[^a-z\x80-\xff]", b" ", bytes(range(256)).lower()), np.uint8
)


@dataclass(frozen=True)
class TermCounts:
    """Materialised term counts and per-group statistics.

    ``counts`` has the non-zero counts of retained terms as (lang, term, source, count, lang_count). ``groups`` has one
    row per group, with its ``total`` count and its index (``slot``) among the ``n_groups`` of its language, plus the
    language's vocabulary size (``n_terms``) and total count (``lang_total``).
    """

    counts: DataFrame
    groups: DataFrame
    smoothing: int

    def share(self, count: Column, total_col: str) -> Column:
        """Return a term's smoothed, scaled probability, which is at least 1 so it is safe as a divisor.

        The row must include the columns of ``groups``.
        """
        scaled_count = (count + self.smoothing).cast("decimal(20,0)") * SCALE
        return 1 + F.call_function(
            "div", scaled_count, F.col(total_col) + self.smoothing * F.col("n_terms")
        )


def count_terms(
    documents: DataFrame, min_documents: int = MIN_DOCUMENTS, smoothing: int = 1
) -> TermCounts:
    """Count terms per group, retaining those that occur in at least ``min_documents`` documents of a language.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. Only ``text``, ``lang`` and
    ``source`` are read, and nulls are treated as empty strings. Texts are not truncated or deduplicated. Groups with no
    terms are included, and empty input yields no groups. Counts are pre-aggregated in each task before the single
    shuffle, so frequent sources and terms do not cause skew.
    """
    if smoothing < 1:
        raise ValueError("the smoothing must be at least 1")
    spark = documents.sparkSession
    by_term = Window.partitionBy("lang", "term")
    by_lang = Window.partitionBy("lang")
    texts = documents.select(
        *[null_to_empty(name).alias(name) for name in _GROUP_KEY],
        encode_utf8("text").alias("data"),
    )
    partial_counts = texts.mapInArrow(
        _count_partition_terms,
        "lang string, source string, term binary, count long, documents long",
    )
    grouped = partial_counts.repartition("lang", "term").groupBy(
        "lang", "term", "source"
    )
    all_counts = grouped.agg(
        *[F.sum(name).alias(name) for name in ("count", "documents")]
    ).withColumns(
        {
            "lang_count": F.sum("count").over(by_term),
            "documents": F.sum("documents").over(by_term),
            "is_first": F.col("source") == F.first("source").over(by_term),
        }
    )
    with limit_batch_size(spark, _SLICE_BYTES), compact_scratch(
        spark
    ) as persist_result:
        counts = persist_result(
            all_counts.filter(F.col("documents") >= min_documents).drop("documents")
        )
        totals = counts.groupBy(*_GROUP_KEY).agg(
            F.sum("count").alias("total"), F.count_if("is_first").alias("n_terms")
        )
        groups = (
            texts.select(*_GROUP_KEY)
            .distinct()
            .join(totals, _GROUP_KEY, "left")
            .fillna(0)
        )
        lang_columns = {
            "n_terms": F.sum("n_terms").over(by_lang),
            "lang_total": F.sum("total").over(by_lang),
            "n_groups": F.count("*").over(by_lang),
            "slot": F.row_number().over(by_lang.orderBy("source")).cast("long") - 1,
        }
        return TermCounts(
            counts, persist_result(groups.withColumns(lang_columns)), smoothing
        )


def build_contingency_tables(
    term_counts: TermCounts,
    tile_terms: int = TILE_TERMS,
    panel_groups: int = PANEL_GROUPS,
) -> DataFrame:
    """Count the terms at each pair of levels for every pair of groups in a language, as ``CELLS_SCHEMA`` rows.

    A cell may be split across several rows. Some terms that are absent from both groups are omitted.
    """
    own_panel = F.floor(F.col("slot") / panel_groups)
    paired_panel = F.col("met")
    tiles = (
        lookup(term_counts.counts, term_counts.groups, _GROUP_KEY)
        .withColumn(
            "met",
            F.explode(
                F.sequence(F.lit(0), F.floor((F.col("n_groups") - 1) / panel_groups))
            ),
        )
        .select(
            "lang",
            "n_groups",
            F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / tile_terms)).alias(
                "shard"
            ),
            F.least(own_panel, paired_panel).alias("panel"),
            F.greatest(own_panel, paired_panel).alias("other_panel"),
            "term",
            "slot",
            term_counts.share(F.col("count"), "total").alias("level"),
        )
    )
    by_tile = tiles.groupBy("lang", "shard", "panel", "other_panel")
    return by_tile.applyInArrow(
        lambda tile: count_contingency_cells(tile, panel_groups), CELLS_SCHEMA
    )


def compute_source_divergences(
    term_counts: TermCounts,
    tile_terms: int = TILE_TERMS,
    panel_groups: int = PANEL_GROUPS,
) -> DataFrame:
    """Return (lang, source, item, value, rank): each group's divergence from every other source ``item`` in its language.

    Rows are ranked by descending divergence, with ties broken by name. Tile sizes do not affect the result.
    """
    absent_share = F.when(
        F.col("n_terms") > 0, term_counts.share(F.lit(0), "total")
    ).otherwise(1)
    groups = term_counts.groups.select(
        "lang", "slot", "source", absent_share.alias("absent"), "n_terms"
    )
    other_groups = groups.select(
        "lang",
        *[F.col(name).alias(f"other_{name}") for name in ("slot", "source", "absent")],
    )
    cells = build_contingency_tables(term_counts, tile_terms, panel_groups)
    cells = lookup(
        lookup(cells, groups, ["lang", "slot"]), other_groups, ["lang", "other_slot"]
    )

    def sum_corrections(p_prefix: str, q_prefix: str) -> Column:
        shares = (
            F.coalesce(F.nullifzero(f"{prefix}level"), f"{prefix}absent")
            for prefix in (p_prefix, q_prefix)
        )
        correction = _chi_square_term(*shares) - _chi_square_term(
            F.col(f"{p_prefix}absent"), F.col(f"{q_prefix}absent")
        )
        return F.sum(F.col("terms") * correction).alias(f"{p_prefix}more")

    def directed_divergence(p_prefix: str, q_prefix: str) -> Column:
        value = F.col("n_terms") * _chi_square_term(
            F.col(f"{p_prefix}absent"), F.col(f"{q_prefix}absent")
        ) + F.zeroifnull(f"{p_prefix}more")
        return F.struct(
            F.col(f"{p_prefix}source").alias("source"),
            F.col(f"{q_prefix}source").alias("item"),
            value.alias("value"),
        )

    # Start from a baseline in which every term is absent from both groups, then add each cell's difference from it.
    directions = (("", "other_"), ("other_", ""))
    pair_key = ["lang", "slot", "other_slot"]
    corrections = cells.groupBy(*pair_key).agg(
        *[sum_corrections(*prefixes) for prefixes in directions]
    )
    pairs = (
        lookup(groups, other_groups, ["lang"])
        .filter(F.col("slot") < F.col("other_slot"))
        .join(corrections, pair_key, "left")
    )
    divergences = pairs.select(
        "lang",
        F.inline(F.array(*[directed_divergence(*prefixes) for prefixes in directions])),
    )
    return divergences.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy(*_GROUP_KEY).orderBy(*_ranking_order())),
    )


def top_distinctive_terms(term_counts: TermCounts, top: int = TOP_TERMS) -> DataFrame:
    """Return (lang, source, item, value, rank): each group's ``top`` most overrepresented terms within its language.

    Ties are broken by UTF-8 byte order of the term.
    """
    shares = {
        "p": term_counts.share(F.col("count"), "total"),
        "q": term_counts.share(F.col("lang_count"), "lang_total"),
    }
    overrepresented = (
        lookup(term_counts.counts, term_counts.groups, _GROUP_KEY)
        .withColumns(shares)
        .filter("p > q")
    )
    scored = overrepresented.withColumns(
        {
            "item": F.col("term").cast("string"),
            "value": _chi_square_term(F.col("p"), F.col("q")),
        }
    )
    return top_n(
        scored.select(*_GROUP_KEY, "item", "value"), _GROUP_KEY, _ranking_order(), top
    )


def _chi_square_term(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _ranking_order() -> list[Column]:
    return [F.desc("value"), F.asc("item")]


def _count_partition_terms(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial term and document frequencies per group, processing about ``_SLICE_BYTES`` of text at a time."""
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(batch["data"], _SLICE_BYTES)
    ):
        data, offsets = flatten_binary(chunk["data"])
        term_lists = pc.ascii_split_whitespace(
            make_binary_array(_NORMALIZATION_TABLE[data], offsets).view(pa.string())
        )
        terms = term_lists.flatten().view(pa.binary()).dictionary_encode()
        lang_ids, source_ids = (
            chunk[name].dictionary_encode().indices.to_numpy().astype(np.int64)
            for name in _GROUP_KEY
        )
        _, group_first_rows, row_group_ids = np.unique(
            lang_ids * len(chunk) + source_ids, return_index=True, return_inverse=True
        )

        # A single sort on a packed (group, term, row) key gives both the term and the document frequencies.
        n_terms = len(terms.dictionary)
        keys = np.repeat(
            row_group_ids * n_terms * len(chunk) + np.arange(len(chunk)),
            term_lists.value_lengths().to_numpy(),
        )
        keys += terms.indices.to_numpy() * np.int64(len(chunk))
        keys.sort()
        offsets = np.flatnonzero(np.append(run_start_mask(keys // len(chunk)), True))
        group_ids, term_ids = np.divmod(keys[offsets[:-1]] // len(chunk), n_terms)
        counts = {
            **{
                name: chunk[name].take(group_first_rows[group_ids])
                for name in _GROUP_KEY
            },
            "term": terms.dictionary.take(term_ids),
            "count": np.diff(offsets),
            "documents": np.diff(counts_to_offsets(run_start_mask(keys))[offsets]),
        }
        yield pa.record_batch(counts).filter(pc.not_equal(counts["term"], b""))
