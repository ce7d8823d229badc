"""Small deterministic samples of large tables."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def seeded_sample(df: DataFrame, keys: Sequence[str], size: int, seed: int) -> pa.Table:
    """Collect up to ``size`` rows, chosen by a seeded hash of ``keys``, which must uniquely identify each row.

    The input is first filtered to about twice that many rows, so the cost of the sort is independent of table size.
    """
    hash_bucket = F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(max(1, df.count())))
    return (
        df.filter(hash_bucket < 2 * size + 100)
        .orderBy(hash_bucket, *keys)
        .limit(size)
        .toArrow()
    )
