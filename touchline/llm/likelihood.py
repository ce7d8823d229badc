"""Score documents by marginal likelihood under a subword lattice, with a word unigram model as the baseline.

Pieces never cross word boundaries, so a document's lattice is the concatenation of its word lattices and its log
probability is their sum. Each distinct word is therefore counted and scored once, in a table that grows with the
corpus. The most frequent words are broadcast because they would skew the join; all others are joined.

Piece probabilities are fitted on the same table by expectation-maximisation (EM). Each iteration collects only one sum
per piece to the driver, regardless of the number of words. Words seen in training also get a whole-word path, weighted
by their count minus an absolute discount. The discounted mass goes to the subword paths (Ney, Essen and Kneser 1994).
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import counts_to_offsets, slice_by_size
from touchline.llm.columns import null_to_empty
from touchline.llm.lattice import UnigramVocabulary
from touchline.session import configured
from touchline.workspace import scratch, stage

SMOOTHING = 0.5
BROADCAST_WORDS = 2**18
LEARNING_ROUNDS = 2
DISCOUNT = 0.75

_BROADCAST_WORD_BYTES = 64
_SLICE_BYTES = 4 * 2**20
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(_SLICE_BYTES)}
_SUM_COLUMNS = ("known", "log_count", "log_marginal")
_PARTIAL_SUMS_SCHEMA = "n_words long, known double, log_count double, log_marginal double, rare_words array<binary>"


def score_documents(
    documents: DataFrame,
    vocabulary: UnigramVocabulary,
    held_out: Column,
    broadcast_words: int = BROADCAST_WORDS,
    learning_rounds: int = 0,
) -> DataFrame:
    """Return one row of scores for each (doc_id, text) row. Other columns are ignored.

    A text is tokenized into words, with A-Z lowercased, plus an end token; a null or empty text has only the end token.
    ``score`` is the log10 probability of the tokens, marginalised over all segmentations into vocabulary pieces.
    ``base_score`` is their log10 probability under a word unigram model with add-0.5 smoothing, trained on the
    ``train_tokens`` tokens of the rows that are not ``held_out``, including duplicate rows. ``n_known`` is how many of
    the ``n_tokens`` were seen in training. Texts are never truncated, and empty input returns no rows.

    If ``learning_rounds`` is positive, the vocabulary is first fitted to the training rows, and training words also get
    a whole-word path. Otherwise it is used unchanged, so it should already have been fitted to similar text.
    """
    texts = documents.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        null_to_empty("text").alias("text"),
    )
    with configured(documents.sparkSession, _SMALL_BATCH_CONF), scratch() as persist:
        counts = stage(_aggregate_word_counts(texts))
        n_train_docs = texts.filter(~F.col("held_out")).count()
        n_words, n_distinct = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)
        ).first()
        train_tokens = n_words + n_train_docs
        n_types = n_distinct + (n_train_docs > 0)
        vocabulary = _fit_vocabulary(
            vocabulary,
            counts.filter(F.col("count") > 0).select("word"),
            learning_rounds,
        )
        interpolate = partial(
            _interpolate_log_prob,
            tokens=train_tokens if learning_rounds else 0,
            types=n_types,
        )
        word_table = _build_word_table(counts, vocabulary)
        words = stage(
            word_table.withColumn(
                "log_marginal", interpolate(F.col("log_marginal"), F.col("count"))
            )
        )
        score_frequent = partial(
            _score_frequent_words,
            common=_collect_frequent_words(words, broadcast_words),
        )
        schema = f"{texts.drop('text').schema.toDDL()}, {_PARTIAL_SUMS_SCHEMA}"
        partial_sums = stage(
            texts.mapInArrow(score_frequent, schema).withColumn(
                "row", F.monotonically_increasing_id()
            )
        )

        rare_words = partial_sums.select(
            "row", F.explode("rare_words").alias("word")
        ).join(words, "word")
        rare_sums = rare_words.groupBy("row").agg(
            *[F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS]
        )
        sums = [
            (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0.0))).alias(name)
            for name in _SUM_COLUMNS
        ]
        totals = persist(
            partial_sums.join(rare_sums, "row", "left").select(
                "doc_id", "held_out", "n_words", *sums
            )
        )

    n_tokens = F.col("n_words") + 1
    log_total = math.log10(train_tokens + SMOOTHING * (n_types + 1))
    return totals.select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (F.col("known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("log_count")
            + math.log10(n_train_docs + SMOOTHING)
            - n_tokens * log_total
        ).alias("base_score"),
        (
            F.col("log_marginal")
            + interpolate(F.lit(vocabulary.end / math.log(10)), F.lit(n_train_docs))
        ).alias("score"),
    )


def _aggregate_word_counts(texts: DataFrame) -> DataFrame:
    """Count each word's occurrences in all texts (``uses``) and in the training texts (``count``)."""
    counts = texts.select("held_out", "text").mapInArrow(
        _count_words, "word binary, uses long, count long"
    )
    return counts.groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )


def _fit_vocabulary(
    initial_vocabulary: UnigramVocabulary, words: DataFrame, n_rounds: int
) -> UnigramVocabulary:
    """Fit piece probabilities to distinct words with EM.

    Each word counts once, because unseen words resemble rare words more than frequent ones. The initial probabilities
    act as a weak prior, so that every word can still be segmented.
    """
    vocabulary = initial_vocabulary
    for _ in range(n_rounds):
        piece_counts = words.mapInArrow(
            partial(_count_pieces, vocabulary=vocabulary), "piece binary, uses double"
        )
        pieces, totals = (
            piece_counts.groupBy("piece").sum("uses").toArrow().to_pydict().values()
        )
        vocabulary = initial_vocabulary.with_counts(
            dict(zip(pieces, totals)), prior=SMOOTHING * len(initial_vocabulary.pieces)
        )
    return vocabulary


def _count_pieces(
    batches: Iterator[pa.RecordBatch], vocabulary: UnigramVocabulary
) -> Iterator[pa.RecordBatch]:
    counts = vocabulary.expected_counts(
        word for batch in batches for word in batch["word"].to_pylist()
    )
    yield pa.record_batch(
        {
            "piece": pa.array(counts.keys(), pa.binary()),
            "uses": pa.array(counts.values(), pa.float64()),
        }
    )


def _interpolate_log_prob(
    subword_log_prob: Column, count: Column, tokens: int, types: int
) -> Column:
    """Interpolate a token's whole-word and subword probabilities and return the log10 result.

    ``tokens`` and ``types`` are the total and distinct token counts of the training data.
    """
    if not tokens:
        return subword_log_prob
    log_backoff = subword_log_prob + math.log10(DISCOUNT * types / tokens)
    return F.when(
        count > 0, F.log10((count - DISCOUNT) / tokens + F.pow(10.0, log_backoff))
    ).otherwise(log_backoff)


def _build_word_table(counts: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add each word's per-occurrence contribution to each of ``_SUM_COLUMNS``."""

    @F.arrow_udf("double")
    def log_marginal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        score_word = vocabulary.word_scorer()
        for words in batches:
            yield pa.array(map(score_word, words.to_pylist()), pa.float64())

    count = F.col("count")
    contributions = (
        (count > 0).cast("double"),
        F.log10(count + SMOOTHING),
        log_marginal("word"),
    )
    return counts.withColumns(dict(zip(_SUM_COLUMNS, contributions)))


def _collect_frequent_words(words: DataFrame, max_words: int) -> pa.Table:
    """Collect up to ``max_words`` of the most frequent short words to the driver.

    The frequency threshold comes from a histogram of a few hundred buckets, which avoids a global sort.
    """
    short_words = words.filter(F.length("word") <= _BROADCAST_WORD_BYTES).withColumn(
        "bar", F.floor(8 * F.log2("uses"))
    )
    min_bucket, running_total = math.inf, 0
    for bucket, size in sorted(
        short_words.groupBy("bar").count().collect(), reverse=True
    ):
        if (running_total := running_total + size) <= max_words:
            min_bucket = bucket
    return (
        short_words.filter(F.col("bar") >= min_bucket)
        .select("word", *_SUM_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.Array, np.ndarray]]:
    """Yield small slices of each batch, with their flattened words and the row index of each word."""
    for batch in batches:
        for row_slice in slice_by_size(batch["text"], _SLICE_BYTES):
            word_lists = pc.ascii_split_whitespace(
                pc.ascii_lower(batch["text"][row_slice])
            )
            words = word_lists.flatten().cast(pa.binary())
            non_empty = pc.greater(pc.binary_length(words), 0)
            yield batch[row_slice], words.filter(non_empty), pc.list_parent_indices(
                word_lists
            ).filter(non_empty).to_numpy()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, words, row_indices in _tokenize_batches(batches):
        encoded = words.dictionary_encode()
        codes = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        train_codes = codes[
            ~rows["held_out"].to_numpy(zero_copy_only=False)[row_indices]
        ]
        total_counts = np.bincount(codes, minlength=n_distinct)
        train_counts = np.bincount(train_codes, minlength=n_distinct)
        yield pa.record_batch(
            {"word": encoded.dictionary, "uses": total_counts, "count": train_counts}
        )


def _score_frequent_words(
    batches: Iterator[pa.RecordBatch], common: pa.Table
) -> Iterator[pa.RecordBatch]:
    frequent_words = common["word"].combine_chunks()
    values = {name: common[name].to_numpy() for name in _SUM_COLUMNS}
    for rows, words, row_indices in _tokenize_batches(batches):
        word_indices = pc.index_in(words, frequent_words).fill_null(-1).to_numpy()
        matched, sum_by_row = word_indices >= 0, partial(
            np.bincount, minlength=len(rows)
        )
        sums = {
            name: sum_by_row(row_indices[matched], value[word_indices[matched]]).astype(
                float
            )
            for name, value in values.items()
        }
        rare_words = pa.ListArray.from_arrays(
            counts_to_offsets(sum_by_row(row_indices[~matched])).astype(np.int32),
            words.filter(~matched),
        )
        passthrough = {name: rows[name] for name in ("doc_id", "held_out")}
        yield pa.record_batch(
            passthrough
            | {"n_words": sum_by_row(row_indices)}
            | sums
            | {"rare_words": rare_words}
        )
