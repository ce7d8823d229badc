"""Build the player pool used for planning, and price managers' squads against it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.lineups import meets_quotas
from touchline.functions.numbers import to_tenths
from touchline.functions.picks import is_full_squad, owned_ids
from touchline.operators.context import with_player_and_team
from touchline.operators.joins import lookup
from touchline.operators.sizing import estimate_task_count
from touchline.operators.versions import PLAYER_KEY, latest_per_player
from touchline.rules import POSITIONS, SQUAD_SIZE, NUM_STARTERS

PLANNING_FIELDS = ("position", "team_code", "price", "xp")


def build_player_pool(
    stats: DataFrame,
    players: DataFrame,
    teams: DataFrame,
    forecasts: DataFrame | None = None,
) -> DataFrame:
    """Return one row per player with a club, a current price and expected points. ``price`` is in tenths.

    ``forecasts`` supplies ``xp`` per season and player; without it the game's own forecast is used.
    The price always comes from the latest statistics, as it may have changed since the forecast.
    """
    enriched = with_player_and_team(latest_per_player(stats), players, teams)
    if forecasts is None:
        return select_pool_columns(enriched.withColumn("xp", F.col("ep_next")))
    return select_pool_columns(
        enriched.join(forecasts.select(*PLAYER_KEY, "xp"), PLAYER_KEY)
    )


def select_pool_columns(scored_players: DataFrame) -> DataFrame:
    """Select the pool columns from enriched player rows, dropping those without a price or ``xp``."""
    return scored_players.dropna(subset=["now_cost", "xp"]).select(
        *PLAYER_KEY,
        F.col("gw").alias("last_gw"),
        "web_name",
        "position",
        "team_code",
        "team_id",
        "now_cost",
        to_tenths(F.col("now_cost")).alias("price"),
        "xp",
    )


def with_squad_details(
    df: DataFrame,
    ids: str,
    table: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str] = PLAYER_KEY,
) -> DataFrame:
    """Add ``squad``, an array of player structs for the ids in array column ``ids``, sorted by id.

    ``table`` must be unique on ``keys``, and unmatched ids are dropped. The rows of ``df`` must be
    distinct, so that no group is larger than the array it was exploded from.
    """
    player_details = table.select(
        *keys, F.struct("player_id", *fields).alias("_player")
    )
    # Repartitioning the narrow rows first avoids a shuffle in the groupBy and spreads the array work across all cores.
    group_cols = [
        name
        for name, data_type in df.dtypes
        if data_type in ("int", "bigint", "string") or name in keys
    ]
    num_partitions = estimate_task_count(df)
    payload = F.struct(*df.drop(*group_cols).columns)
    partitioned = df.repartition(num_partitions, *group_cols).withColumns(
        {"_rest": payload, "_digest": F.xxhash64(payload.cast("string"))}
    )
    # If the table cannot be broadcast, every pick is shuffled twice, so keep the row's arrays on the first pick only.
    picks = partitioned.select(
        *group_cols,
        "_digest",
        "_rest",
        F.posexplode_outer(ids).alias("_place", "player_id"),
    )
    picks = picks.withColumn(
        "_rest", F.when(F.zeroifnull("_place") == 0, F.col("_rest"))
    )
    join_keys = sorted(keys, key=lambda name: name != "player_id")
    grouped = (
        lookup(picks, player_details, join_keys, "left")
        .repartition(num_partitions, *group_cols)
        .groupBy(*group_cols, "_digest")
    )
    squad = F.sort_array(F.collect_list("_player")).alias("squad")
    aggregated = grouped.agg(squad, F.collect_list("_rest")[0].alias("_rest"))
    return aggregated.select(*group_cols, "_rest.*", "squad").select(
        *df.columns, "squad"
    )


def get_holdings(managers: DataFrame) -> DataFrame:
    """Return each manager's free transfers, bank balance and distinct ``owned`` player ids."""
    owned = owned_ids(F.col("picks")).alias("owned")
    return managers.select(
        "manager_id", "season", "free_transfers", "bank_tenths", owned
    )


def full_squads(
    managers: DataFrame, pool: DataFrame, fields: Sequence[str] = PLANNING_FIELDS
) -> DataFrame:
    """Return the managers who own exactly 15 distinct pool players, each with their ``squad``."""
    squads = with_squad_details(
        get_holdings(managers.filter(is_full_squad(F.col("picks")))),
        "owned",
        pool,
        fields,
    )
    return squads.filter(F.size("squad") == SQUAD_SIZE)


def with_best_eleven(squads: DataFrame, xp: Column | None = None) -> DataFrame:
    """Add the best valid ``eleven`` to squads that meet the quotas, as structs with ``player_id`` and ``xp``.

    Each position's minimum is filled first, and the best remaining outfielders take the other slots.
    Ties go to the lower id. The captain comes first and the vice-captain second. ``xp`` is an optional
    array of expected points that overrides the squad's own.
    """
    xp = F.col("squad.xp") if xp is None else xp
    player_fields = {
        "order": F.transform(xp, lambda points: -points),
        "player_id": F.col("squad.player_id"),
        "xp": xp,
    }
    by_position = F.arrays_zip(
        F.col("squad.position"),
        *[values.alias(name) for name, values in player_fields.items()],
    )
    required_starters = []
    flex_candidates = []
    start = 1
    for position in sorted(POSITIONS):
        optional_slots = position.max_starters - position.min_starters
        required_starters.append(F.slice("_players", start, position.min_starters))
        flex_candidates.append(
            F.slice("_players", start + position.min_starters, optional_slots)
        )
        start += position.quota
    flex_slots = NUM_STARTERS - sum(position.min_starters for position in POSITIONS)
    eleven = F.concat(
        *required_starters,
        F.slice(F.sort_array(F.concat(*flex_candidates)), 1, flex_slots),
    )
    return (
        squads.withColumn("_sorted", F.sort_array(by_position))
        .withColumn(
            "_players",
            F.arrays_zip(
                *[F.col(f"_sorted.{name}").alias(name) for name in player_fields]
            ),
        )
        .select(*squads.columns, F.sort_array(eleven).alias("eleven"))
    )


def select_best_lineups(squads: DataFrame) -> DataFrame:
    """Return the squads that meet the position quotas, with their best ``eleven``."""
    return with_best_eleven(squads.filter(meets_quotas(F.col("squad.position"))))


def budgets(managers: DataFrame, pool: DataFrame) -> DataFrame:
    """Compute each manager's budget in tenths: squad value at current prices plus bank balance."""
    picks = get_holdings(managers).withColumn("player_id", F.explode_outer("owned"))
    priced_picks = lookup(picks, pool.select(*PLAYER_KEY, "price"), PLAYER_KEY, "left")
    totals = priced_picks.groupBy("manager_id", "free_transfers", "bank_tenths").agg(
        F.count("price").cast("int").alias("priced"),
        (F.count("player_id") - F.count("price")).cast("int").alias("unpriced"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("value_tenths"),
    )
    return totals.withColumn(
        "budget_tenths", F.col("value_tenths") + F.col("bank_tenths")
    )
