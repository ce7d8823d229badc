"""Compare the source divergence audit with a brute-force reference that sums over all terms using Python integers."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, lower_ascii, generate_prose, write_table
from touchline.llm import jobs
from touchline.llm.divergence import TermCounts, count_terms, compute_source_divergences
from touchline.llm.level_products import count_contingency_cells

TEXTS_SCHEMA = pa.schema(dict.fromkeys(("lang", "source", "text"), pa.string()))


def table(rows) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(TEXTS_SCHEMA.names, row)) for row in rows], TEXTS_SCHEMA
    )


def reference_divergences(rows):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower_ascii(text))
        counts[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))
    for lang, sources in counts.items():
        vocab = [term for term, doc_freq in doc_freqs[lang].items() if doc_freq >= 3]

        def smoothed_shares(term_freqs):
            total = sum(term_freqs[term] + 1 for term in vocab)
            return {term: 1 + 10**9 * (term_freqs[term] + 1) // total for term in vocab}

        overall, by_source = smoothed_shares(sum(sources.values(), Counter())), {
            name: smoothed_shares(term_freqs) for name, term_freqs in sources.items()
        }
        for source, p in by_source.items():
            pairs = {
                other: sum((p[t] - q[t]) ** 2 // q[t] for t in vocab)
                for other, q in by_source.items()
                if other != source
            }
            terms = {
                t: (p[t] - q) ** 2 // q
                for t, q in overall.items()
                if sources[source][t] and p[t] > q
            }
            for part, values, limit in (("pair", pairs, None), ("term", terms, 200)):
                ranked = sorted(
                    values.items(), key=lambda entry: (-entry[1], entry[0].encode())
                )[:limit]
                yield from (
                    (lang, source, part, *entry, rank)
                    for rank, entry in enumerate(ranked, start=1)
                )


def generate_corpus(seed: int, sources: int):
    rng = random.Random(seed)
    source_names = ["hot"] * sources + [
        None,
        "",
        *[f"site {i}" for i in range(sources - 2)],
    ]
    rows = [
        (
            rng.choice(["xx", "xx", None, ""]),
            rng.choice(source_names),
            generate_prose(rng, rng.randrange(300)),
        )
        for _ in range(150)
    ]
    rows += [("xx", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("xx", "mute", None),
        ("xx", "hot", generate_prose(rng, 50_000)),
    ]
    rows += [
        ("no terms", "a", "only twice"),
        ("no terms", "b", "Only twice 123"),
        *[("alone", "a", "one source")] * 3,
    ]
    return rows + [
        *[("ties", "a", "z é ￮ 😀 y")] * 3,
        *[("ties", source, "x") for source in ("😀", "￮", "b")],
    ]


def test_job_matches_brute_force(spark, tmp_path):
    rows = generate_corpus(seed=51, sources=5)
    expected = list(reference_divergences(rows))
    assert (
        max(row[-1] for row in expected) == 200
        and ("no terms", "a", "pair", "b", 0, 1) in expected
    )
    actual_df = jobs.source_divergence(
        spark, write_table(tmp_path, "documents", table(rows))
    )
    assert [dtype for _, dtype in actual_df.dtypes] == ["string"] * 4 + [
        "bigint",
        "int",
    ]
    assert_same_rows(collect_rows(actual_df), expected)


def test_small_tiles_match_brute_force_with_broadcast_joins_disabled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = generate_corpus(seed=52, sources=9)
    actual_df = compute_source_divergences(
        count_terms(spark.createDataFrame(table(rows))), tile_terms=300, panel_groups=3
    )
    assert_same_rows(
        collect_rows(actual_df),
        [
            (*row[:2], *row[3:])
            for row in reference_divergences(rows)
            if row[2] == "pair"
        ],
    )


def test_contingency_cells_count_all_level_pairs_across_blocks():
    levels = np.random.default_rng(53).zipf(1.3, size=(5000, 4)) % 10**9 - 1
    levels = levels[levels.any(axis=1)].clip(0)
    term, slot = np.nonzero(levels)
    constants = {"lang": "xx", "n_groups": 4, "panel": 0, "other_panel": 0}
    constant_columns = {name: [value] * len(term) for name, value in constants.items()}
    tile = pa.table(
        {"term": term, "slot": slot, "level": levels[term, slot]} | constant_columns
    )
    cell_counts = Counter()
    for _, *cell, n_terms in zip(
        *count_contingency_cells(tile, 64).to_pydict().values()
    ):
        cell_counts[tuple(cell)] += n_terms
    assert cell_counts == Counter(
        (a, row[a], b, row[b])
        for row in levels.tolist()
        for b in range(4)
        for a in range(b)
    )


def test_share_is_exact_when_scaled_count_exceeds_64_bits(spark):
    count = 3 * 10**12 + 7
    total = 9 * 10**13 + 1
    n_terms = 10**9
    counts_df = spark.createDataFrame(
        [(count, total, n_terms)], "count long, total long, n_terms long"
    )
    share = TermCounts(counts_df, counts_df, smoothing=1).share(F.col("count"), "total")
    assert collect_rows(counts_df.select(share)) == [
        (1 + 10**9 * (count + 1) // (total + n_terms),)
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            jobs.source_divergence(spark, write_table(tmp_path, "documents", table([])))
        )
        == []
    )
