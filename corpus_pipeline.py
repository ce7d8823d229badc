"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
preserve the input columns. Every stage accepts null texts and duplicate rows, processes texts of any length without
truncation, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import bpe, jobs, mixing, quality_rules, simhash, suffix_dedup
from touchline.llm.bpe_vocabulary import Vocabulary
from touchline.llm.columns import ColumnStash
from touchline.llm.suffix_dedup import MIN_PASSAGE_BYTES, MIN_PASSAGE_WORDS
from touchline.workspace import discard, scratch


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality-rule vote, including null and empty ones."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Texts with no words form a single group."""
    return simhash.first_of_each_group(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every occurrence of a long repeated passage and drop documents that become empty as a result.

    ``n_chars`` is updated to match. Documents without repeats, including null and empty ones, are unchanged.
    """
    stash = ColumnStash(docs, "text", "n_chars")
    spans = F.col("repeated_spans")
    has_repeats = F.size("repeated_spans") > 0
    spans_df = suffix_dedup.with_repeated_spans(
        stash.rows, MIN_PASSAGE_BYTES, words=MIN_PASSAGE_WORDS
    )
    deduped_df = spans_df.withColumn(
        "text", suffix_dedup.remove_spans_as_text("text", spans)
    )
    if "n_chars" in deduped_df.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", F.when(has_repeats, F.length("text")).otherwise(F.col("n_chars"))
        )
    return stash.restore(deduped_df.filter(~has_repeats | (F.col("text") != "")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each document zero, one or two times with its original id."""
    stash = ColumnStash(docs, "doc_id", "text", "source")
    repetitions_df = mixing.with_repetitions(
        stash.rows, mixing.assign_cyclic_weights(docs)
    )
    return stash.restore(mixing.repeat_rows(repetitions_df, F.col("repetitions")))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, overwriting any existing columns with those names.

    Null and empty texts produce no tokens.
    """
    encoded_df = bpe.with_token_ids(
        docs, Vocabulary.load(jobs.get_tokenizer_path(jobs.RANK_FILE))
    )
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenise),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet for the next to read."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        with scratch() as materialise:
            previous_docs, docs = docs, materialise(stage_fn(spark, docs, sf_dir))
        discard(previous_docs)
    return docs
