"""Find every byte of a corpus that is part of a long repeated substring, using distributed prefix doubling.

Ranking all suffixes would shuffle about forty bytes per byte of text in each round, so the suffix array is sparse: it
holds only suffixes that start at the boundaries chosen by ``phrases``, and treats each phrase as one symbol. No repeats
are missed, because equal strings are split at the same boundaries.

1. Long texts are split into overlapping segments. Identical segments, from duplicates or periodic text, are ranked once.
2. Prefix doubling (Manber and Myers 1993) pairs each suffix's rank with the rank 1, 2, 4, ... phrases ahead, then sorts
   and re-ranks the pairs. A suffix drops out once it is unique or has been ranked to the full depth of its core.
3. Suffixes that are still tied share their core. The bytes on either side of it are then compared over progressively
   shorter runs of windows to find exactly where the repeat starts and ends.

Phrases and the bytes around cores are compared by 64-bit hashes. A false positive requires a collision among the few
windows that share a core.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import sieve
from touchline.llm.columns import digest, let, unique_column_name, encode_utf8
from touchline.llm.phrases import SUFFIXES_SCHEMA, WINDOW_RUNS_SCHEMA, PhraseParser
from touchline.llm.word_repeats import find_short_repeats
from touchline.llm.working_tables import compact_scratch
from touchline.session import get_shuffle_partitions
from touchline.workspace import discard, scratch, stage

MIN_REPEAT_BYTES = 400
# A passage counts as long if it meets either threshold.
MIN_PASSAGE_BYTES = 250
MIN_PASSAGE_WORDS = 51
# A segment has at most one suffix per byte, so this also bounds how much is collected into a single row.
SEGMENT_BYTES = 2**16

_SPANS_TYPE = "array<struct<start: int, end: int>>"
_RANK_PAIR_COLUMNS = ["rank", "next_rank", "step"]
_RUN_COLUMNS = ["segment", "cut", "first", "last"]


def with_repeated_spans(
    documents: DataFrame,
    length: int = MIN_REPEAT_BYTES,
    segment_bytes: int = SEGMENT_BYTES,
    words: int | None = None,
) -> DataFrame:
    """Add ``repeated_spans``, the maximal byte ranges ``[start, end)`` of ``text`` covered by repeated substrings.

    A substring of ``length`` UTF-8 bytes is repeated if it also starts at any other position, in the same text or
    another, overlapping or not. Every occurrence is marked. Null, empty and shorter texts have no spans. Duplicate rows
    match each other and so are fully covered. Long texts are not truncated. Empty input gives empty output.

    If ``words`` is given, a repeat of fewer bytes also counts, even in a shorter text, when ASCII whitespace splits it
    into at least that many words. Like any repeat, it may start and end mid-word.
    """
    if length < 2:
        raise ValueError("repeats must be at least 2 bytes long")
    if words is not None and words < 2:
        raise ValueError("repeats must be at least 2 words long")
    with compact_scratch(documents.sparkSession) as keep:
        raw_segments = _split_into_segments(documents, length, segment_bytes)
        parser = PhraseParser(length)
        with scratch() as keep_merged:
            segments = stage(_deduplicate_segments(raw_segments))
            repeats = _find_repeated_windows(
                _find_tied_suffixes(segments, parser), segments, parser
            )
            segment_spans = keep_merged(
                _merged(_compute_covered_ranges(repeats, segments, length), "piece")
            )
        segment_counts = stage(
            raw_segments.groupBy("digest", "offset", "piece").count()
        )
        hot_keys = keep(_find_hot_texts(segment_counts.filter("offset = 0")))
        relative_ranges = segment_counts.join(segment_spans, "piece").select(
            "digest", "offset", F.inline("spans")
        )
        ranges = relative_ranges.select(
            "digest",
            *[(F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")]
        )
        if words is not None:
            ranges = ranges.unionByName(find_short_repeats(documents, words, length))
        spans = keep(_merged(ranges, "digest"))
    return _attach_spans(documents.drop("repeated_spans"), spans, hot_keys)


def remove_spans_as_bytes(text: Column | str, spans: Column) -> Column:
    """Concatenate the UTF-8 bytes of a text that fall outside its spans. A span may split a multi-byte character."""
    return let(
        encode_utf8(text),
        lambda data: _concat_outside_ranges(data, spans["start"], spans["end"]),
    ).cast("binary")


def remove_spans_as_text(text: Column | str, spans: Column) -> Column:
    """Remove every character that overlaps a span. A text without spans, including null, is returned unchanged."""

    def remove_whole_chars(data: Column) -> Column:
        starts = F.transform(
            spans["start"], lambda start: _snap_to_char_boundary(data, start, -1)
        )
        return _concat_outside_ranges(
            data,
            starts,
            F.transform(spans["end"], lambda end: _snap_to_char_boundary(data, end, 1)),
        )

    return F.when(
        F.size(spans) > 0, let(encode_utf8(text), remove_whole_chars)
    ).otherwise(F.coalesce(text))


def count_covered_bytes(spans: Column | str) -> Column:
    """Return the total number of bytes covered by the spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def _find_hot_texts(text_counts: DataFrame) -> DataFrame:
    """From (digest, count), return the digests of duplicated texts with more rows than an average shuffle partition.

    There are always fewer such texts than partitions.
    """
    total = text_counts.agg(F.sum("count")).first()[0] or 0
    return text_counts.filter(
        F.col("count")
        > max(1, total / get_shuffle_partitions(text_counts.sparkSession))
    ).select("digest")


def _attach_spans(
    documents: DataFrame, spans: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    """Join each row to the spans of its text, shuffling only rows that may have spans and are not in ``hot_keys``.

    Hot texts would skew the join. They are duplicates and therefore fully covered, so they are marked without a shuffle.
    """
    key_col = unique_column_name(documents, "key")
    empty_spans = F.array().cast(_SPANS_TYPE)
    unshuffled_parts = []
    keyed = documents.withColumn(key_col, digest("text"))
    if not hot_keys.isEmpty():
        hot_keys = F.broadcast(hot_keys.toDF(key_col))
        full_span = F.array(F.struct(F.lit(0), F.octet_length("text"))).cast(
            _SPANS_TYPE
        )
        unshuffled_parts.append(
            keyed.join(hot_keys, key_col, "left_semi").withColumn(
                "repeated_spans", full_span
            )
        )
        keyed = keyed.join(hot_keys, key_col, "left_anti")
    unmatched, candidates = sieve.split(keyed, F.col(key_col), spans.select("digest"))
    unshuffled_parts.append(unmatched.withColumn("repeated_spans", empty_spans))
    joined = candidates.join(spans.toDF(key_col, "repeated_spans"), key_col, "left")
    joined = joined.withColumn(
        "repeated_spans", F.coalesce("repeated_spans", empty_spans)
    )
    return reduce(
        DataFrame.union, [part.drop(key_col) for part in (*unshuffled_parts, joined)]
    )


def _split_into_segments(
    documents: DataFrame, length: int, segment_bytes: int
) -> DataFrame:
    """Split texts into (digest, offset, data, piece) segments that overlap just enough for every window to fit in one."""

    def build_segments(data: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            return F.struct(
                offset.alias("offset"),
                F.substring(data, offset + 1, segment_bytes + length - 1).alias("data"),
            )

        return F.transform(
            F.sequence(F.lit(0), F.length(data) - length, F.lit(segment_bytes)),
            build_segment,
        )

    texts = documents.select(
        digest("text").alias("digest"), encode_utf8("text").alias("data")
    )
    eligible_texts = texts.withColumn("size", F.length("data")).filter(
        F.col("size") >= length
    )
    segments = eligible_texts.select(
        "digest", "size", F.inline(let(F.col("data"), build_segments))
    )
    segment_digest = F.when(
        F.length("data") == F.col("size"), F.col("digest")
    ).otherwise(F.unhex(F.sha2("data", 256)))
    return segments.select("digest", "offset", "data", segment_digest.alias("piece"))


def _deduplicate_segments(raw_segments: DataFrame) -> DataFrame:
    """Deduplicate segments, assign each an id, and flag those that occurred more than once as ``copied``."""
    distinct = raw_segments.groupBy("piece").agg(
        F.first("data").alias("data"), (F.count("*") > 1).alias("copied")
    )
    return distinct.withColumns(
        {"size": F.length("data"), "segment": F.monotonically_increasing_id()}
    )


def _find_tied_suffixes(segments: DataFrame, parser: PhraseParser) -> DataFrame:
    """Return the suffixes whose core is not unique, as runs of windows. Equal cores have equal ``rank``."""
    with scratch() as keep:
        initial_pairs = stage(
            segments.select("segment", "data").mapInArrow(
                parser.suffixes, SUFFIXES_SCHEMA
            )
        )
        pairs, depth, finished = initial_pairs, 2, []
        while True:
            ranked = stage(_rerank_suffixes(pairs))
            discard(initial_pairs)
            # Ranks are only unique within a round, so hash the round's depth into the core's id.
            finished.append(
                ranked.filter(F.col("depth") <= depth).withColumn(
                    "rank", F.xxhash64("rank", F.lit(depth))
                )
            )
            if ranked.filter(F.col("depth") > depth).isEmpty():
                tied = reduce(DataFrame.unionByName, finished)
                return keep(
                    tied.filter(F.col("first") <= F.col("last")).select(
                        *_RUN_COLUMNS, "rank"
                    )
                )
            pairs, depth = _build_rank_pairs(ranked, depth), 2 * depth


def _rerank_suffixes(pairs: DataFrame) -> DataFrame:
    """Rank suffixes by the sort order of their rank pairs, and drop those whose pair is unique.

    Equal pairs are aggregated map-side and sorted as one row, so a passage in every document does not cause skew.
    """
    duplicate_pairs = (
        pairs.groupBy(*_RANK_PAIR_COLUMNS).count().filter(F.col("count") > 1)
    )
    ranks = duplicate_pairs.orderBy(*_RANK_PAIR_COLUMNS).select(
        *_RANK_PAIR_COLUMNS, F.monotonically_increasing_id().alias("new_rank")
    )
    return pairs.join(ranks, _RANK_PAIR_COLUMNS).select(
        "position", "depth", *_RUN_COLUMNS, F.col("new_rank").alias("rank")
    )


def _build_rank_pairs(ranked: DataFrame, depth: int) -> DataFrame:
    """Pair each rank over ``depth`` phrases with the rank ``depth`` phrases ahead, or fewer if the core ends sooner.

    If a suffix's partner was already dropped as unique, the suffix is unique too and the inner join drops it.
    """
    partners = ranked.filter(F.col("depth") >= depth).select(
        "segment", F.col("position").alias("partner"), F.col("rank").alias("next_rank")
    )
    unfinished = ranked.filter(F.col("depth") > depth).withColumn(
        "step", F.least(F.col("depth") - depth, F.lit(depth))
    )
    return unfinished.withColumn("partner", F.col("position") + F.col("step")).join(
        partners, ["segment", "partner"]
    )


def _find_repeated_windows(
    runs: DataFrame, segments: DataFrame, parser: PhraseParser
) -> DataFrame:
    """Narrow runs of windows with a shared core down to those that are repeated in full.

    A run is repeated if its full context occurs more than once, and is not if no other run has its rank. For ranks that
    remain unresolved, one run per context is split and rechecked, down to single windows.
    """
    texts = stage(
        segments.select("segment", "data").join(
            runs.select("segment").distinct(), "segment", "left_semi"
        )
    )
    repeats = []
    previous_stage = runs
    is_shared = F.col("count") > 1
    for width in sorted({parser.choices, round(parser.choices**0.5), 1}, reverse=True):
        runs_by_segment = runs.groupBy("segment").agg(
            F.collect_list(F.struct("rank", "cut", "first", "last")).alias("runs")
        )
        split_runs = partial(parser.window_runs, width=width)
        sub_runs = stage(
            texts.join(runs_by_segment, "segment").mapInArrow(
                split_runs, WINDOW_RUNS_SCHEMA
            )
        )
        discard(previous_stage)

        # A single window is its own context. Stage the counts, since Spark can only split a skewed join once they are.
        keys = ["rank", "context"] if width > 1 else ["rank"]
        counts = sub_runs.groupBy(*keys).agg(
            F.count("*").alias("count"),
            *[F.first(name).alias(name) for name in _RUN_COLUMNS]
        )
        contexts = previous_stage = stage(
            counts if width > 1 else counts.filter(is_shared).select("rank", "count")
        )
        repeated = sub_runs.join(
            contexts.filter(is_shared).select(*keys), keys, "left_semi"
        )
        repeats.append(stage(repeated.select("segment", "first", "last")))
        discard(sub_runs)
        if width > 1:
            ranks = contexts.groupBy("rank").agg(
                ((F.count("*") > 1) & ~F.bool_and(is_shared)).alias("open")
            )
            runs = contexts.join(stage(ranks.filter("open")), "rank", "left_semi")
    return reduce(DataFrame.unionByName, repeats)


def _compute_covered_ranges(
    repeats: DataFrame, segments: DataFrame, length: int
) -> DataFrame:
    """Return the byte ranges of repeated windows and of duplicated segments as (piece, start, end)."""
    windows = repeats.join(
        segments.filter(~F.col("copied")).select("segment", "piece"), "segment"
    )
    duplicates = segments.filter("copied").select(
        "piece", F.lit(0).alias("start"), F.col("size").alias("end")
    )
    return duplicates.union(windows.select("piece", "first", F.col("last") + length))


def _merged(ranges: DataFrame, key: str) -> DataFrame:
    """Merge byte ranges into sorted ``spans`` per key."""
    endpoints = ranges.groupBy(key).agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list("end")).alias("ends"),
    )
    # With starts and ends sorted independently, there is a gap exactly where a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    return endpoints.select(
        key, F.arrays_zip(starts, ends).cast(_SPANS_TYPE).alias("spans")
    )


def _concat_outside_ranges(data: Column, starts: Column, ends: Column) -> Column:
    gaps = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, F.length(data)),
        lambda gap_start, gap_end: F.substring(
            data, gap_start + 1, gap_end - gap_start
        ).cast("string"),
    )
    return F.array_join(gaps, "")


def _snap_to_char_boundary(data: Column, offset: Column, direction: int) -> Column:
    """Return the byte offset of the nearest UTF-8 character boundary in the given direction."""
    candidates = [offset + direction * distance for distance in range(4)]
    return F.coalesce(
        *[
            F.when(~F.substring(data, pos + 1, 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        ],
        offset
    )
