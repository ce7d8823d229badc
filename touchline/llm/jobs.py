"""Jobs that apply each operator to a full table, given a Spark session and the input data directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import (
    bpe,
    decontamination,
    divergence,
    likelihood,
    mixing,
    permutation_index,
    quality_rules,
    ranker,
    shared_runs,
    simhash,
    suffix_dedup,
    token_alignment,
    warc,
)
from touchline.llm.bpe_vocabulary import Vocabulary
from touchline.llm.columns import in_fold, encode_utf8
from touchline.llm.lattice import UnigramVocabulary
from touchline.llm.tokenizer_pair import TokenizerPair
from touchline.llm.working_tables import compact_scratch, limit_batch_size
from touchline.operators.joins import lookup
from touchline.operators.sizing import spread
from touchline.sources.tables import InputTables
from touchline.workspace import new_workspace_path, stage

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_MODEL = "byte_bpe_50k.json"
BENCHMARK_WINDOW_WORDS = 10

_ALIGNMENT_BATCH_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioning it if it has too few splits to use all cores."""
    return spread(spark.read.parquet(InputTables(spark, data_dir).path(name)))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, normalise the archives and read them back through their index.

    Returns each page's payload size and digest, its record type and, for a revisit record, the page it refers to.
    The archives remain in ``output_dir``; any left there by an earlier run are ignored.
    """
    root = str(output_dir or new_workspace_path(spark, "warc"))
    archives = warc.write_archives(
        warc.build_page_records(read_table(spark, data_dir, "pages")), f"{root}/whole"
    )
    normalised = warc.normalise_archives(archives, f"{root}/indexed")
    if failed_archive := normalised.filter(F.isnotnull("error")).first():
        raise OSError(
            f"{failed_archive.source} could not be read back: {failed_archive.error}"
        )
    index = lookup(
        warc.read_index(spark, f"{root}/indexed"),
        normalised.select("archive"),
        ["archive"],
        "left_semi",
    )
    records = warc.read_records(index)
    record_metadata = stage(
        records.withColumn("payload_bytes", F.length("payload").cast("long")).drop(
            "payload", "url"
        )
    )
    resolved = warc.resolve_revisits(record_metadata, "payload_bytes", "payload_digest")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours, with exact distances, of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return permutation_index.search_by_dimension(
        embeddings, embeddings.filter("vec_id % 100 = 0")
    )


def lattice_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's log10 probability under subword lattice and word count models trained on an 80% split."""
    vocabulary = UnigramVocabulary.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 1)
    return likelihood.score_documents(
        documents, vocabulary, held_out, learning_rounds=likelihood.LEARNING_ROUNDS
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score (0 to 1) and predicted label, holding out 20% of labels from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = ranker.fit_ranker(documents, ranker.preferences_from_labels(labels))
    ranked = stage(ranker.with_strength(documents, model).select("doc_id", "strength"))
    predictions = ranker.with_prediction(
        ranked, ranker.find_cutoff_quantile(ranked, labels)
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, its quality probability from the rules' votes, and whether it is kept."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    signals = stage(quality_rules.with_signals(documents).drop("text"))
    predictions = quality_rules.with_quality_prediction(
        signals, quality_rules.fit_label_model(signals)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return predictions.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality_probability"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate cluster."""
    fingerprinted = simhash.with_fingerprint(
        read_table(spark, data_dir, "documents")
    ).select("doc_id", "fingerprint")
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.with_component(fingerprinted).select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and span counts for repeated 400-byte substrings, and a digest of the remaining text.

    Most passages of just over 50 words are shorter than 400 bytes and so are not removed. ``has_repeat`` is true if a
    document has bytes removed or shares such a passage with another document.
    """
    spans = F.col("repeated_spans")
    has_removed_bytes = F.col("n_removed") > 0
    with compact_scratch(spark) as persist_result:
        doc_stats = stage(
            suffix_dedup.with_repeated_spans(
                read_table(spark, data_dir, "documents")
            ).select(
                "doc_id",
                F.length(encode_utf8("text")).cast("long").alias("n_bytes"),
                suffix_dedup.count_covered_bytes(spans).alias("n_removed"),
                F.size(spans).cast("long").alias("n_spans"),
                F.sha2(suffix_dedup.remove_spans_as_bytes("text", spans), 256).alias(
                    "kept_sha256"
                ),
                "text",
            )
        )
        overlapping = shared_runs.find_overlapping_texts(
            doc_stats, suffix_dedup.MIN_PASSAGE_WORDS, asked=~has_removed_bytes
        )
        keyed = doc_stats.withColumn("key", shared_runs.text_key("text")).drop("text")
        flagged = keyed.join(
            overlapping.withColumn("has_repeat", F.lit(True)), "key", "left"
        ).drop("key")
        return persist_result(
            flagged.withColumn(
                "has_repeat", has_removed_bytes | F.isnotnull("has_repeat")
            )
        )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words it contributes to the mix."""
    documents = read_table(spark, data_dir, "documents")
    mixed = mixing.with_repetitions(documents, mixing.assign_cyclic_weights(documents))
    sampled_words = F.col("size") * F.col("repetitions")
    return mixed.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "repetitions",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, a digest of its token ids and a digest of the decoded bytes."""
    vocabulary = Vocabulary.load(get_tokenizer_path(RANK_FILE, tokenizer_dir))
    encoded = bpe.with_token_ids(read_table(spark, data_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id", bpe.decode("token_ids", vocabulary).alias("tokens")
    ).select(
        "doc_id",
        (F.length("tokens.packed") / 4).cast("long").alias("n_tokens"),
        F.sha2("tokens.packed", 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the output of two tokenizers for each document and score its alignment links by corpus frequency."""
    tokenizers = TokenizerPair.load(
        *[get_tokenizer_path(name, tokenizer_dir) for name in (BYTE_MODEL, PIECE_MODEL)]
    )
    aligned = token_alignment.align_documents(
        read_table(spark, data_dir, "documents"), tokenizers
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    with limit_batch_size(spark, _ALIGNMENT_BATCH_BYTES), compact_scratch(
        spark
    ) as persist_result:
        staged = stage(aligned.withColumn("groups_sha256", digest).drop("groups"))
        scored = token_alignment.score_links(
            staged, token_alignment.count_links(staged, tokenizers)
        )
        return persist_result(
            scored.select(*scored.drop("groups_sha256").columns, "groups_sha256")
        )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, with a count and digest of the matching items."""
    passages = decontamination.extract_passages(
        read_table(spark, data_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    )
    result = decontamination.find_passages(
        read_table(spark, data_dir, "documents"), passages, min_containment=1.0
    )
    return decontamination.summarize_contamination(
        result.documents, result.matches.filter("verbatim"), passages
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language and source, return its divergence from every other source and its 200 most distinctive terms."""
    term_counts = divergence.count_terms(read_table(spark, data_dir, "documents"))
    pairs = divergence.compute_source_divergences(term_counts).withColumn(
        "part", F.lit("pair")
    )
    combined = pairs.unionByName(
        divergence.top_distinctive_terms(term_counts).withColumn("part", F.lit("term"))
    )
    return combined.select("lang", "source", "part", "item", "value", "rank")
