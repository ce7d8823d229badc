"""Column expressions for parsing CSV text whose header differs from file to file.

Spark's CSV reader binds a schema by position and shares one header between all files of a scan,
so it cannot load downloads whose column order varies.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_AND_COMMA = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_DECIMAL_NUMBER = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity|nan)\s*$"
_NULL_TEXTS = ("", "NaN")


def strip_bom_and_cr(text: Column) -> Column:
    """Remove byte-order marks and carriage returns."""
    return F.regexp_replace(text, "[\N{BYTE ORDER MARK}\r]", "")


def split_lines(content: Column) -> Column:
    """Split text into lines after applying ``strip_bom_and_cr``, keeping empty lines."""
    return F.split(strip_bom_and_cr(F.coalesce(content, F.lit(""))), "\n")


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields. The slower regex extraction runs only on lines that contain a quote."""
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unescaped).otherwise(field)


def nullify_missing(field: Column) -> Column:
    """Replace empty and ``NaN`` fields with null."""
    return F.when(~field.isin(*_NULL_TEXTS), field)


def try_cast_text(text: Column, data_type: str) -> Column:
    """Cast text to ``data_type``, returning null for invalid numbers. ``3.0`` is a valid integer and ``3.5`` is not."""
    if data_type in ("int", "bigint"):
        decimal_value = text.try_cast("decimal(38,18)")
        integer_value = F.when(
            decimal_value % 1 == 0, decimal_value.try_cast(data_type)
        )
        return F.when(text.rlike(r"^-?\d+$"), text.try_cast(data_type)).otherwise(
            integer_value
        )
    if data_type == "double":
        return F.when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))
    if data_type == "boolean":
        return F.lower(text) == "true"
    return text
