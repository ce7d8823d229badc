"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace that separates words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest of the text, used as the key to join per-text results back to their rows."""
    return F.unhex(F.sha2(encode_utf8(text), 256))


def split_words(text: Column | str) -> Column:
    """Split text into words on whitespace, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def match_count(text: Column | str, pattern: str) -> Column:
    """Count the regex matches in the text, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(pattern)).cast("long")


def in_fold(doc_id: Column, fold: int, num_folds: int = 5) -> Column:
    """Return whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. False for a null id."""
    return (F.crc32(doc_id.cast("string").cast("binary")) % num_folds).eqNullSafe(fold)


def null_safe_key(col_name: str) -> Column:
    """Build a string join key from a column so that null values match each other."""
    return F.coalesce(F.concat(F.lit("="), F.col(col_name).cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used inside a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, wanted: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while wanted in existing_names:
        wanted += "_"
    return wanted


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. Using ``explode`` stops later filters from re-evaluating it."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, F.explode(F.array(struct_col)))
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


class ColumnStash:
    """Temporarily rename all columns except ``visible_cols`` so that an operator's output cannot overwrite them."""

    def __init__(self, df: DataFrame, *visible_cols: str):
        self._names = df.columns
        self._aliases = [
            name if name in visible_cols else f"aside_{i}"
            for i, name in enumerate(self._names)
        ]
        self.rows = df.toDF(*self._aliases)

    def restore(self, df: DataFrame) -> DataFrame:
        """Select only the original columns, restoring their names and order."""
        return df.select(*self._aliases).toDF(*self._names)
