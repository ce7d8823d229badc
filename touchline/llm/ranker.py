"""Rank documents by quality with a Bradley-Terry model, and threshold the ranking at a quantile.

A document's strength is a linear function of its text features. The probability that it is preferred to another is the
logistic of their difference in strength. Weights are fitted on a bounded sample of preference pairs. Strengths and
quantiles are computed over all documents, and text is never shuffled.
"""

import logging
import math
import operator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.batches import make_list_array
from touchline.llm.columns import encode_utf8
from touchline.llm.sampling import seeded_sample
from touchline.operators.ranking import with_running_sums
from touchline.workspace import scratch, stage

MAX_LABELLED_PER_CLASS = 5_000
MAX_PAIRS = 20_000
CUTOFF = 0.3

_N_FEATURES = 256 + 8
# Added to each feature's standard deviation before scaling, so that a byte that is rare in the sample cannot dominate.
_MIN_FEATURE_SCALE = 0.05

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Ranker:
    """Feature weights, and the intercept that centres the training sample's mean strength at 0."""

    weights: np.ndarray
    offset: float


def extract_text_features(text: bytes) -> np.ndarray:
    """Return the square root of each byte's frequency in the full text, plus length and repetition statistics."""
    words = text.split()
    lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
    n_words = max(1, len(words))
    n_lines = max(1, len(lines))
    text_stats = (
        math.log(n_words),
        math.log1p(len(text) / n_words),
        math.log(n_words / n_lines),
        math.log1p(len(set(words))) / math.log1p(n_words),
        (max(0, n_words - 2) - len(set(zip(words, words[1:], words[2:])))) / n_words,
        sum(map(operator.eq, words, words[1:])) / n_words,
        (len(lines) - len(set(lines))) / n_lines,
        sum(line[-1] in b".!?" for line in lines) / n_lines,
    )
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return np.concatenate((np.sqrt(byte_counts / max(1, len(text))), text_stats))


def preferences_from_labels(
    labels: DataFrame,
    max_per_class: int = MAX_LABELLED_PER_CLASS,
    n_pairs: int = MAX_PAIRS,
    seed: int = 42,
) -> DataFrame:
    """Build (winner, loser) pairs from seeded samples of the documents with ``quality`` 1 and 0 respectively.

    Other labels and null ids are ignored, and duplicate rows count once. The result is empty if either class is.
    """
    rng = np.random.default_rng(seed)

    def sample_ids(quality: int) -> pa.ChunkedArray:
        ids = (
            labels.filter(F.col("quality") == quality)
            .select("doc_id")
            .dropna()
            .distinct()
        )
        return seeded_sample(ids, ["doc_id"], max_per_class, seed)["doc_id"]

    samples = {"winner": sample_ids(1), "loser": sample_ids(0)}
    if not all(map(len, samples.values())):
        return labels.select(*[F.col("doc_id").alias(name) for name in samples]).limit(
            0
        )
    pairs = {
        name: ids.take(rng.permutation(n_pairs) % len(ids))
        for name, ids in samples.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    documents: DataFrame,
    preferences: DataFrame,
    max_pairs: int = MAX_PAIRS,
    ridge: float = 0.003,
    seed: int = 42,
) -> Ranker:
    """Minimise the logistic loss on the feature differences of up to ``max_pairs`` distinct (winner, loser) pairs.

    Pairs that reference an unknown document are ignored. If several rows share an id, the lexicographically smallest
    feature vector is used. With no usable pairs, all documents get the same strength.
    """
    distinct_pairs = preferences.select("winner", "loser").dropna().distinct()
    pairs = list(
        zip(
            *seeded_sample(distinct_pairs, distinct_pairs.columns, max_pairs, seed)
            .to_pydict()
            .values()
        )
    )
    ids = pa.table({"doc_id": sorted({doc_id for pair in pairs for doc_id in pair})})

    @F.arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        flat_features = np.concatenate(
            [extract_text_features(text.as_py()) for text in texts]
        )
        return make_list_array(flat_features, np.arange(len(texts) + 1) * _N_FEATURES)

    sampled_ids = documents.sparkSession.createDataFrame(
        ids, documents.select("doc_id").schema
    )
    sampled_docs = documents.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    examples = sampled_docs.select(
        "doc_id", features_udf(encode_utf8("text")).alias("features")
    )
    examples = (
        examples.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    row_by_id = {
        doc_id: row for row, doc_id in enumerate(examples["doc_id"].to_pylist())
    }
    pair_indices = np.array(
        [
            (row_by_id[winner], row_by_id[loser])
            for winner, loser in pairs
            if winner in row_by_id and loser in row_by_id
        ]
    )
    if not len(pair_indices):
        return Ranker(np.zeros(_N_FEATURES), 0.0)

    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    scale = features.std(axis=0) + _MIN_FEATURE_SCALE
    weights = (
        _fit_logistic_newton(
            (features[pair_indices[:, 0]] - features[pair_indices[:, 1]]) / scale, ridge
        )
        / scale
    )
    return Ranker(weights, -float(features.mean(axis=0) @ weights))


def with_strength(documents: DataFrame, ranker: Ranker) -> DataFrame:
    """Add a ``strength`` column computed solely from the full ``text``. Null text is treated as empty."""

    @F.arrow_udf("double")
    def strength_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_text_features(text.as_py()) @ ranker.weights + ranker.offset
                for text in texts
            ],
            pa.float64(),
        )

    return documents.withColumn("strength", strength_udf(encode_utf8("text")))


def find_cutoff_quantile(ranked: DataFrame, labels: DataFrame) -> float:
    """Return the fraction of all documents to reject that misclassifies the fewest labels.

    Ties go to the candidate closest to the mean of the tied candidates. Returns 0 if no document is labelled 0.
    """
    label_counts = labels.groupBy("doc_id").agg(
        *[F.count_if(F.col("quality") == n).alias(f"labelled_{n}") for n in (0, 1)]
    )
    labelled = (
        ranked.select("doc_id", "strength")
        .join(label_counts, "doc_id", "left")
        .fillna(0, ["labelled_0", "labelled_1"])
    )
    aggs = (
        F.count("*"),
        F.sum("labelled_0"),
        F.sum(F.col("labelled_1") - F.col("labelled_0")),
    )
    with scratch():
        histogram = stage(
            labelled.groupBy("strength")
            .agg(*aggs)
            .toDF("strength", "cut", "bad", "more_errors")
        )
        total, n_negatives = histogram.agg(F.sum("cut"), F.sum("bad")).first()
        if not n_negatives:
            return 0.0
        cutoffs = with_running_sums(
            histogram, [], ["strength"], ["cut", "more_errors"]
        ).select("cut", "more_errors")
    cutoffs = cutoffs.union(ranked.sparkSession.range(1).select(F.lit(0), F.lit(0)))
    min_errors, mean_cutoff = (
        cutoffs.groupBy("more_errors").avg("cut").orderBy("more_errors").first()
    )
    return (
        cutoffs.filter(F.col("more_errors") == min_errors)
        .orderBy(F.abs(F.col("cut") - mean_cutoff), "cut")
        .first()
        .cut
        / total
    )


def with_prediction(
    ranked: DataFrame, quantile: float, cutoff: float = CUTOFF
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``cutoff`` and 0 otherwise.

    The score is the probability of being preferred to a reference document, whose strength is chosen so that the cutoff
    falls on the exact quantile of all strengths. Ties at the quantile are all kept. Empty input gives empty output.
    """
    with scratch():
        histogram = stage(ranked.groupBy("strength").agg(F.count("*").alias("weaker")))
        is_rejected = F.col("weaker") <= round(
            quantile * (histogram.agg(F.sum("weaker")).first()[0] or 0)
        )
        bounds = F.max(F.when(is_rejected, F.col("strength"))), F.min(
            F.when(~is_rejected, F.col("strength"))
        )
        midpoint = F.coalesce(
            (bounds[0] + bounds[1]) / 2, bounds[0] + 1, bounds[1] - 1, F.lit(0.0)
        )
        threshold = (
            with_running_sums(histogram, [], ["strength"], ["weaker"])
            .agg(midpoint)
            .first()[0]
        )
    score = 1 / (1 + F.exp(threshold - F.col("strength")) * (1 - cutoff) / cutoff)
    return ranked.withColumns(
        {"score": score, "predicted": (score >= cutoff).cast("int")}
    )


def _fit_logistic_newton(
    differences: np.ndarray, ridge: float, max_steps: int = 50
) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-difference . weights)) plus a ridge penalty, using Newton's method."""
    n_pairs, n_features = differences.shape
    weights = np.zeros(n_features)

    def loss(candidate: np.ndarray) -> float:
        return (
            np.logaddexp(0, -(differences @ candidate)).mean()
            + ridge / 2 * candidate @ candidate
        )

    for _ in range(max_steps):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = ridge * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / n_pairs + ridge * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-12:
            return weights
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    _log.warning("the weights of the ranker had not settled after %d steps", max_steps)
    return weights
