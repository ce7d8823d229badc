"""Storage layouts and write helpers for the input tables managed by the library."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.ranking import first_per_key
from touchline.operators.versions import GAMEWEEK_KEY
from touchline.sources.snapshots import Draft, TableLayout

STATS_KEY = ["season", "id", "gw"]

# A partition is the smallest unit that an update rewrites.
LAYOUTS = {
    "playerstats": TableLayout(partition_by=GAMEWEEK_KEY),
    "players": TableLayout(partition_by=["season"]),
    "teams": TableLayout(partition_by=["season"]),
    "fixtures": TableLayout(partition_by=["season"]),
    "gameweeks": TableLayout(partition_by=["season"]),
}


def get_latest_stats(stats: DataFrame) -> DataFrame:
    """Return the latest ``playerstats`` record for each season, player and gameweek."""
    return first_per_key(stats, STATS_KEY, [F.desc("stat_id")])


def build_partition_filter(records: DataFrame, columns: Sequence[str]) -> Column:
    """Build a predicate matching the seasons or gameweeks in ``records``, using literals to allow partition pruning."""
    partition_key = F.concat_ws("/", *columns)
    return partition_key.isin(
        [row[0] for row in records.select(partition_key).distinct().collect()]
    )


def write_input_table(
    txn: Draft, name: str, df: DataFrame, partition_filter: Column | None = None
) -> None:
    """Write ``df`` as the full contents of an input table, using its existing layout or the default one.

    If ``df`` differs from the stored data only in the partitions matching ``partition_filter``, only those are
    computed and written, unless a column's type has changed.
    """
    layout = txn.outputs[name].layout if name in txn else LAYOUTS[name]
    is_incremental = partition_filter is not None and txn.can_patch(name, df)
    df = df.filter(partition_filter) if is_incremental else df
    if not layout.bucket_by:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        df = df.hint("rebalance", *layout.partition_by)
    if is_incremental:
        txn.replace_partitions(name, df, layout)
    else:
        txn.replace(name, df, layout)
