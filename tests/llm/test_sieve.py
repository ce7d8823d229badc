"""Test that the Bloom filter has no false negatives and that false positives do not affect stage output."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from touchline.llm import sieve, suffix_dedup


def test_split_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000).selectExpr(
        "nullif(id, 1) AS key", "id AS cell", "id AS bits", "id AS `a.b`"
    )
    keys_df = df.filter("key % 10 = 0 OR key IS NULL").select("key")
    unmatched_df, candidates_df = sieve.split(df, F.col("key"), keys_df)
    assert unmatched_df.schema == candidates_df.schema == df.schema
    unmatched_keys, candidate_keys = (
        [row.key for row in part.collect()] for part in (unmatched_df, candidates_df)
    )
    assert Counter(unmatched_keys + candidate_keys) == Counter(
        [0, None, *range(2, 20_000)]
    )
    assert {None, *range(0, 20_000, 10)} <= set(candidate_keys) and len(
        candidate_keys
    ) < 2_001 + 18_000 / 100


@pytest.mark.parametrize(
    "n_keys, sizes", [(0, [50, 0]), (33, [0, 50])], ids=["no keys", "too many keys"]
)
def test_filter_is_skipped_for_empty_or_oversized_key_set(
    spark, monkeypatch, n_keys, sizes
):
    monkeypatch.setattr(sieve, "MAX_CELLS", 1)
    assert [
        part.count()
        for part in sieve.split(spark.range(50), F.col("id"), spark.range(n_keys))
    ] == sizes


@pytest.mark.parametrize(
    "apply",
    [apply for _, apply in corpus_pipeline.STAGES[:3]],
    ids=lambda apply: apply.__name__,
)
def test_false_positives_do_not_change_stage_output(spark, monkeypatch, apply):
    rng = random.Random(31)
    clean = [generate_prose(rng, 120) for _ in range(12)]
    rows = [
        *enumerate([*clean, *clean[:3], *EDGE_CASE_TEXTS]),
        (None, generate_prose(rng, 120)),
        (5, clean[5]),
        (6, generate_prose(rng, 120)),
    ]
    baseline = Counter(apply(spark, documents(spark, rows), "").collect())
    monkeypatch.setattr(sieve, "MAX_CELLS", 0)
    assert Counter(apply(spark, documents(spark, rows), "").collect()) == baseline
    assert set(clean[6:]) <= {row.text for row in baseline} and baseline.total() < len(
        rows
    )


def test_hot_text_duplicates_are_fully_marked_without_partition_skew(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(32)
    hot_text, duplicate_text, unique_text = (generate_prose(rng, 120) for _ in range(3))
    texts = [hot_text] * 60 + [duplicate_text, duplicate_text, unique_text, None]
    spans_df = suffix_dedup.with_repeated_spans(documents(spark, enumerate(texts)))
    rows = spans_df.withColumn("task", F.spark_partition_id()).collect()
    expected = {
        doc_id: [(0, len(text.encode()))] if text in (hot_text, duplicate_text) else []
        for doc_id, text in enumerate(texts)
    }
    assert sorted((row.doc_id, row.repeated_spans) for row in rows) == list(
        expected.items()
    )
    assert max(Counter(row.task for row in rows if row.text == hot_text).values()) < 30
