"""Find benchmark passages in a corpus with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu 2008).

Each passage is treated as a set of word shingles. A passage-length window of a document matches if it contains enough
of those shingles.

1. A single scan of the corpus finds shingles shared with the benchmark. Shingles are ordered by ascending frequency.
2. A window needing ``k`` of ``n`` shingles must contain one of the rarest ``n - k + 1``, so only that prefix is joined.
3. Candidates are pruned if the document is too short, or if too few nearby shingles come later in the ordering.
4. The remaining candidates are verified by computing the exact overlap of the windows around them.

The join uses only built-in functions, never shuffles full texts, and matches shingles by their words, not by hashes.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.columns import with_columns_computed_once
from touchline.llm.columns import null_to_empty
from touchline.operators.joins import lookup
from touchline.workspace import scratch, stage

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# Maximum number of 64-bit rows in the broadcast Bloom filter, regardless of benchmark size.
_PREFILTER_CELLS = 2**20


@dataclass(frozen=True)
class PassageMatches:
    """The searched ``documents`` and the passage ``matches`` found in them.

    ``documents`` has columns (row, doc_id, n_words), where ``row`` is a surrogate key that distinguishes duplicates.
    ``matches`` has columns (row, passage, start, end, containment, verbatim). ``start`` and ``end`` are zero-based word
    offsets, from the first shingle the window shares with the passage to the end of the last. ``verbatim`` is true if
    that span equals the passage.
    """

    documents: DataFrame
    matches: DataFrame


def normalized_words(text: Column | str) -> Column:
    """Lowercase A-Z and split the text into words on non-alphanumeric ASCII. Null yields an empty array."""
    return F.regexp_extract_all(
        F.translate(null_to_empty(text), ascii_uppercase, ascii_lowercase),
        F.lit(WORD_PATTERN),
        0,
    )


def extract_passages(
    benchmark: DataFrame, window_words: int | None = None
) -> DataFrame:
    """Convert (item_id, text) rows to (item_id, passage), one per item or per sliding window of ``window_words`` words.

    An item shorter than the window yields a single passage, and an item with no words yields none.
    """
    items = with_columns_computed_once(
        benchmark.select("item_id", "text"), words=normalized_words("text")
    ).filter(F.size("words") > 0)
    ngrams = _explode_ngrams(
        items, F.size("words") if window_words is None else window_words
    )
    return ngrams.select("item_id", _ngram_text().alias("passage"))


def find_passages(
    documents: DataFrame,
    passages: DataFrame,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
) -> PassageMatches:
    """Find every window that contains at least ``min_containment`` of the distinct shingles of a ``passage``.

    Only ``doc_id`` and ``text`` are read. A passage shorter than ``shingle_words`` words is treated as a single
    shingle. Texts are never truncated, null and empty texts have no words, and duplicate rows are matched
    independently. If there are no passages nothing matches, and if there are no documents both results are empty.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("the containment must be above 0 and at most 1")
    with scratch() as persist_result:
        distinct_passages = passages.select("passage").distinct()
        indexed_passages = stage(
            distinct_passages.withColumn("passage_no", F.monotonically_increasing_id())
        )
        ngrams = _explode_ngrams(
            indexed_passages.withColumn("words", F.split("passage", " ")), shingle_words
        )
        hash_col = _ngram_hash(shingle_words).alias("hash")
        shingles = stage(
            ngrams.select(
                "passage_no", "width", "place", _ngram_text().alias("shingle"), hash_col
            )
        )
        prefiltered = stage(_prefilter_shingles(documents, shingles, shingle_words))

        corpus_shingles = prefiltered.filter(F.isnotnull("shingle"))
        tokens = stage(_rank_shingles_by_frequency(shingles, corpus_shingles))
        prefixes = stage(
            _prefixes(lookup(shingles, tokens, ["shingle"]), min_containment)
        )
        occurrences = lookup(corpus_shingles, tokens, ["shingle"]).select(
            "row", "n_words", "place", "token"
        )
        matches = lookup(
            _verify_candidates(_generate_candidates(occurrences, prefixes)),
            indexed_passages,
            ["passage_no"],
        )
        return PassageMatches(
            persist_result(
                prefiltered.filter("opens").select("row", "doc_id", "n_words")
            ),
            persist_result(
                matches.select(
                    "row", "passage", "start", "end", "containment", "verbatim"
                )
            ),
        )


def summarize_contamination(
    documents: DataFrame, matches: DataFrame, passages: DataFrame
) -> DataFrame:
    """Return (doc_id, n_words, n_hit, item_ids) for each document of a ``PassageMatches``, using the given ``matches``.

    ``n_hit`` is the number of words covered by a match. ``item_ids`` is a sorted array of distinct ids as strings; an
    item with a null id counts towards ``n_hit`` but is not listed. Matches are deduplicated per document and passage
    before the join to items, which limits fan-out when many items share a passage.
    """
    matched_words = matches.select(
        "row", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")
    )
    hit_counts = matched_words.groupBy("row").agg(
        F.count_distinct("word").alias("n_hit")
    )
    passage_items = passages.select(
        "passage", F.col("item_id").cast("string")
    ).distinct()
    items_by_row = (
        matches.select("row", "passage")
        .distinct()
        .join(passage_items, "passage")
        .groupBy("row")
    )
    summary = hit_counts.join(
        items_by_row.agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")),
        "row",
    )
    return documents.join(summary, "row", "left").select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def _explode_ngrams(df: DataFrame, length: Column | int) -> DataFrame:
    """Emit a row per n-gram of ``words``, with its offset (``place``) and ``width`` (``length``, or less if short)."""
    with_width = df.withColumn("width", F.least(F.size("words"), F.lit(length)))
    return with_width.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width")))
    )


def _ngram_text() -> Column:
    return F.concat_ws(" ", F.slice("words", F.col("place") + 1, F.col("width")))


def _ngram_hash(max_width: int) -> Column:
    return F.xxhash64(
        *[
            F.when(F.col("width") > i, F.get("words", F.col("place") + i))
            for i in range(max_width)
        ]
    )


def _prefilter_shingles(
    documents: DataFrame, shingles: DataFrame, shingle_words: int
) -> DataFrame:
    """Return positions whose ``shingle`` may be in the benchmark, plus one row per document flagged by ``opens``."""
    bloom_columns = {
        "cell": F.pmod(F.shiftright("hash", 6), F.lit(_PREFILTER_CELLS)),
        "bit": F.expr("1L << int(hash & 63)"),
    }
    bloom_filter = (
        shingles.withColumns(bloom_columns)
        .groupBy("cell")
        .agg(F.bit_or("bit").alias("bits"))
    )
    widths = sorted(
        width for (width,) in shingles.select("width").distinct().collect()
    ) or [shingle_words]

    # Whole-stage codegen fuses everything from here to the filter, so the words array is not copied for each position.
    tokenized = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        normalized_words("text").alias("words"),
    )
    positions = (
        tokenized.select("*", F.posexplode_outer("words").alias("place", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("hash", _ngram_hash(shingle_words))
        .withColumns(bloom_columns)
        .join(F.broadcast(bloom_filter), "cell", "left")
    )
    is_first_row = (F.zeroifnull("place") == 0) & (F.col("width") == widths[0])
    passes_filter = (F.col("bits").bitwiseAND(F.col("bit")) != 0) & (
        F.col("place") + F.col("width") <= F.size("words")
    )
    return positions.filter(is_first_row | passes_filter).select(
        "row",
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        is_first_row.alias("opens"),
        "place",
        F.when(passes_filter, _ngram_text()).alias("shingle"),
    )


def _rank_shingles_by_frequency(
    shingles: DataFrame, corpus_shingles: DataFrame
) -> DataFrame:
    """Assign each benchmark shingle a ``token`` id, in ascending order of frequency across corpus and benchmark."""
    occurrences = shingles.select("shingle", F.lit(True).alias("wanted")).union(
        corpus_shingles.select("shingle", F.lit(False))
    )
    counts = occurrences.groupBy("shingle").agg(
        F.count("*").alias("uses"), F.bool_or("wanted").alias("wanted")
    )
    ordered = counts.filter("wanted").orderBy("uses", "shingle")
    return ordered.select("shingle", F.monotonically_increasing_id().alias("token"))


def _prefixes(shingles: DataFrame, min_containment: float) -> DataFrame:
    """Emit a row per prefix ``token`` of each passage, with its token ``sequence`` and minimum overlap (``needed``)."""
    token_sequence = F.sort_array(F.collect_list(F.struct("place", "token")))["token"]
    token_sets = shingles.groupBy("passage_no", "width").agg(
        token_sequence.alias("sequence")
    )
    token_sets = token_sets.withColumn(
        "tokens", F.sort_array(F.array_distinct("sequence"))
    ).withColumn("size", F.size("tokens"))
    min_overlap = F.greatest(
        F.ceil(F.round(F.col("size") * min_containment, 9)).cast("int"), F.lit(1)
    )
    prefix = F.slice("tokens", 1, F.col("size") - F.col("needed") + 1)
    return (
        token_sets.withColumn("needed", min_overlap)
        .withColumn("token", F.explode(prefix))
        .drop("tokens")
    )


def _generate_candidates(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return positions that could hold the rarest shingle of a match, with neighbouring occurrences in ``near``."""
    is_long_enough = F.col("n_words") - F.col("width") + 1 >= F.col("needed")
    prefix_hits = lookup(
        occurrences, prefixes.select("token", "width", "needed").distinct(), ["token"]
    ).filter(is_long_enough)
    candidate_occurrences = lookup(
        occurrences, prefix_hits.select("row").distinct(), ["row"], "left_semi"
    )

    max_distance = (prefixes.agg(F.max(F.size("sequence"))).first()[0] or 1) - 1
    neighbour_window = (
        Window.partitionBy("row")
        .orderBy("place")
        .rangeBetween(-max_distance, max_distance)
    )
    with_neighbours = candidate_occurrences.withColumn(
        "near", F.collect_list(F.struct("token", "place")).over(neighbour_window)
    )

    def can_overlap(neighbour: Column) -> Column:
        return (F.abs(neighbour["place"] - F.col("place")) < F.size("sequence")) & (
            neighbour["token"] >= F.col("token")
        )

    anchors = lookup(with_neighbours, prefixes, ["token"])
    return anchors.filter(
        is_long_enough & (F.size(F.filter("near", can_overlap)) >= F.col("needed"))
    )


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    """Compute the exact overlap of each window around a candidate and return the matches.

    To avoid duplicates, a window is emitted only for the first occurrence of its rarest shingle.
    """
    start = F.col("start")
    window_shingles = F.col("inside")
    with_shared_shingles = with_columns_computed_once(
        candidates,
        near=F.filter("near", lambda x: F.array_contains("sequence", x["token"])),
    )
    windows = with_shared_shingles.withColumn("start", F.explode("near.place")).filter(
        start <= F.col("place")
    )
    in_window = F.filter(
        "near", lambda x: x["place"].between(start, start + F.size("sequence") - 1)
    )
    overlap = F.size(F.array_distinct(window_shingles["token"]))
    is_match = (overlap >= F.col("needed")) & (
        F.array_min(window_shingles) == F.struct("token", "place")
    )
    return (
        with_columns_computed_once(windows, inside=in_window)
        .filter(is_match)
        .select(
            "row",
            "passage_no",
            start,
            (F.array_max(window_shingles["place"]) + F.col("width")).alias("end"),
            (overlap / F.col("size")).alias("containment"),
            (window_shingles["token"] == F.col("sequence")).alias("verbatim"),
        )
    )
