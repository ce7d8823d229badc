"""Set apart the few rows that a verdict concerns, so that all others need not be shuffled to learn of it.

The verdicts' keys set bits in a blocked Bloom filter (Putze, Sanders and Singler 2007), which is broadcast. A row with
a bit that is not set surely has no verdict. The others are only suspects and must be settled exactly, so a crowded
filter costs time but changes no result. Only built-in functions are used.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.columns import unique_column_name

# The filter has at most this many rows of 64 bits, however many keys there are.
MAX_CELLS = 2**21

_BITS_PER_KEY = 4
# With 4 keys in a cell, one other row in 200 is a suspect. With 32, most are.
_ROOMY_CELL, _FULL_CELL = 4, 32


def split(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose ``key`` is surely not among ``keys``, and the suspects. Neither part is shuffled.

    ``keys`` is a stored table with one column, of the key's type. Keys may repeat, and null is a key like any other.
    Each row is in exactly one part. If there are too many keys for the filter to be of use, all rows are suspects.
    """
    n_keys = keys.count()
    if n_keys == 0:
        return rows, rows.limit(0)
    if n_keys > _FULL_CELL * MAX_CELLS:
        return rows.limit(0), rows
    n_cells = min(n_keys // _ROOMY_CELL + 1, MAX_CELLS)
    hashed, cell, bits = (
        unique_column_name(rows, name) for name in ("hashed", "cell", "bits")
    )

    def placed(frame: DataFrame, value: Column) -> DataFrame:
        place = F.pmod(F.shiftright(hashed, 6 * _BITS_PER_KEY), F.lit(n_cells))
        return frame.withColumn(hashed, F.xxhash64(value)).withColumn(cell, place)

    mask = reduce(
        Column.bitwiseOR,
        (
            _bit_mask(F.shiftright(hashed, 6 * number))
            for number in range(_BITS_PER_KEY)
        ),
    )
    cells = placed(keys, keys[0]).groupBy(cell).agg(F.bit_or(mask).alias(bits))
    probed = placed(rows, key).join(F.broadcast(cells), cell, "left")
    is_suspect = F.zeroifnull(bits).bitwiseAND(mask) == mask
    return probed.filter(~is_suspect).drop(hashed, cell, bits), probed.filter(
        is_suspect
    ).drop(hashed, cell, bits)


def _bit_mask(value: Column) -> Column:
    """The one of 64 bits that the lowest six bits of a value name."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), value.bitwiseAND(63).cast("int")
    )
