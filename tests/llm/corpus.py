"""Builders for small test corpora. All texts are synthetic, including the junk and corrupted copies."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t\x0b\x0c\r ",
    "One",
    "ÉCOLE École ÉCOLE",
    "a\xa0b c d\x00e",
    "😀 中文。\n\n😀 中文。",
)
# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "key",
    "first",
    "plan",
    "digest",
    "record",
    "copy",
    "rank",
    "count",
    "data",
    "aside_0",
    "a.b",
)

_SYLLABLES = (
    "an",
    "be",
    "cho",
    "dé",
    "el",
    "fu",
    "gra",
    "hin",
    "is",
    "jo",
    "kü",
    "lem",
    "mo",
    "nar",
    "os",
    "pri",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate random text with one sentence per line."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def documents(spark, rows, add_conflicting_columns: bool = True):
    """Create a multi-partition DataFrame from (doc_id, text) or (doc_id, text, source) rows.

    ``CONFLICTING_COLUMNS`` are added by default to expose column name collisions.
    """
    df = spark.createDataFrame(make_documents_table(rows)).repartition(3)
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in CONFLICTING_COLUMNS
            if add_conflicting_columns
        ],
    )


def make_documents_table(rows) -> pa.Table:
    full_rows = [
        (doc_id, text, "xx", *(source or ["web"]), None if text is None else len(text))
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in full_rows], DOCUMENTS_SCHEMA
    )


def write_table(data_dir, name: str, table: pa.Table) -> str:
    """Write an input table as Parquet with ``CONFLICTING_COLUMNS`` appended and return its directory."""
    for column_name in CONFLICTING_COLUMNS:
        table = table.append_column(
            column_name, pa.array(["extra"] * len(table), pa.string())
        )
    pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)


def write_documents(data_dir, rows) -> str:
    return write_table(data_dir, "documents", make_documents_table(rows))
