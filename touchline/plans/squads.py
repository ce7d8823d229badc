"""Validate and score managers' squads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.lineups import (
    clubs_over_limit,
    current_team_score,
    is_legal_formation,
    lineup_score,
    meets_quotas,
    count_occurrences,
    build_squad_sheet,
)
from touchline.functions.numbers import array_sum, to_millions
from touchline.functions.picks import (
    flagged_ids,
    contains_player,
    is_full_squad,
    owned_ids,
    starter_ids,
)
from touchline.operators.calendar import (
    filter_seasons,
    get_next_gameweeks,
    with_next_gameweek,
)
from touchline.operators.context import CLUB_KEY, with_next_opponent
from touchline.operators.joins import lookup
from touchline.operators.ranking import first_per_key
from touchline.operators.squads import (
    select_best_lineups,
    budgets,
    full_squads,
    with_squad_details,
)
from touchline.operators.versions import PLAYER_KEY, latest_per_player
from touchline.plans.market import build_managers_pool
from touchline.rules import POSITION_LABELS, SQUAD_SIZE
from touchline.sources.squad_documents import filter_usable_responses
from touchline.sources.tables import InputTables
from touchline.workspace import stage

CERTAIN_TO_PLAY = 100
_PERCENTILE_STEPS = 200
_PERCENTILE_ACCURACY = 10_000


def squad_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manager's budget: the current value of their squad plus their bank balance."""
    tables = InputTables(spark, data_dir)
    return budgets(tables.managers, build_managers_pool(tables)).select(
        "manager_id",
        "priced",
        "unpriced",
        to_millions(F.col("value_tenths")).alias("squad_value"),
        to_millions(F.col("bank_tenths")).alias("bank"),
        to_millions(F.col("budget_tenths")).alias("budget"),
        "free_transfers",
    )


def check_squads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored squad against the rules on size, positions and players per club."""
    tables = InputTables(spark, data_dir)
    picks = F.col("picks")
    squads = tables.managers.select(
        "manager_id",
        "season",
        is_full_squad(picks).alias("size_ok"),
        owned_ids(picks).alias("owned"),
    )
    checks = with_squad_details(
        squads, "owned", tables.players, ["position", "team_code"]
    ).select(
        "manager_id",
        "size_ok",
        (F.size("owned") - F.size("squad")).alias("unknown_players"),
        meets_quotas(F.col("squad.position")).alias("positions_ok"),
        clubs_over_limit(F.col("squad.team_code")).alias("crowded_clubs"),
    )
    return checks.withColumn(
        "legal",
        F.col("size_ok") & F.col("positions_ok") & (F.size("crowded_clubs") == 0),
    )


def check_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every manager's starting lineup, captain and vice-captain."""
    tables = InputTables(spark, data_dir)
    picks = F.col("picks")
    starters = F.col("starting")
    lineups = tables.managers.select(
        "manager_id",
        "season",
        starter_ids(picks).alias("starting"),
        flagged_ids(picks, "is_captain").alias("captains"),
        flagged_ids(picks, "is_vice_captain").alias("vices"),
    )
    positions = F.col("squad.position")
    captain_id = F.get("captains", 0)
    vice_captain_id = F.get("vices", 0)
    checks = with_squad_details(
        lineups, "starting", tables.players, ["position"]
    ).select(
        "manager_id",
        F.size(starters).alias("starters"),
        *[
            count_occurrences(positions, label).alias(f"{label.lower()}s")
            for label in POSITION_LABELS
        ],
        ((F.size(starters) == F.size(positions)) & is_legal_formation(positions)).alias(
            "formation_ok"
        ),
        ((F.size("captains") == 1) & contains_player(starters, captain_id)).alias(
            "captain_ok"
        ),
        (
            (F.size("vices") == 1)
            & contains_player(starters, vice_captain_id)
            & ~contains_player(F.col("captains"), vice_captain_id)
        ).alias("vice_ok"),
    )
    return checks.withColumn(
        "legal", F.col("formation_ok") & F.col("captain_ok") & F.col("vice_ok")
    )


def check_squad_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each manager's newly submitted squad against their budget, the position quotas and the club limit."""
    tables = InputTables(spark, data_dir)
    player_pool = build_managers_pool(tables)
    submissions = filter_usable_responses(tables.responses).select(
        "manager_id",
        "season",
        "response_id",
        "fetched_at",
        F.col("picks.element").alias("submitted"),
    )
    stored_timestamps = tables.managers.select(
        "manager_id", "season", F.col("fetched_at").alias("stored_at")
    )
    new_submissions = lookup(
        submissions.distinct(), stored_timestamps, ["manager_id", "season"]
    ).filter(F.col("fetched_at") > F.col("stored_at"))
    latest_submissions = first_per_key(
        new_submissions, ["manager_id"], [F.desc("response_id")]
    ).drop("fetched_at", "stored_at")
    squads = with_squad_details(
        latest_submissions, "submitted", player_pool, ["position", "team_code", "price"]
    )
    cost = F.when(
        F.size("squad") == SQUAD_SIZE, array_sum(F.col("squad.price"), "bigint")
    )
    return squads.join(budgets(tables.managers, player_pool), "manager_id").select(
        "manager_id",
        "response_id",
        to_millions(cost).alias("cost"),
        to_millions(F.col("budget_tenths")).alias("budget"),
        (cost <= F.col("budget_tenths")).alias("budget_ok"),
        meets_quotas(F.col("squad.position")).alias("positions_ok"),
        (F.size(clubs_over_limit(F.col("squad.team_code"))) == 0).alias("clubs_ok"),
    )


def best_lineup_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a squad sheet with each manager's best legal lineup, captain and vice-captain, assuming no transfers."""
    tables = InputTables(spark, data_dir)
    squads = full_squads(
        tables.managers,
        build_managers_pool(tables),
        ["web_name", "position", "now_cost", "xp"],
    )
    sheet = build_squad_sheet(F.col("squad"), F.col("eleven"))
    sheet_rows = select_best_lineups(squads).select(
        "manager_id", F.posexplode(sheet).alias("index", "line")
    )
    return sheet_rows.select(
        "manager_id",
        "line.player_id",
        "line.player.web_name",
        "line.player.position",
        "line.player.now_cost",
        "line.shown_xp",
        "line.role",
        (F.col("index") + 1).alias("line_no"),
    )


def lineup_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each squad's chosen lineup, its best legal lineup, and its best lineup ignoring formation rules."""
    tables = InputTables(spark, data_dir)
    chosen_lineups = tables.managers.select(
        "manager_id",
        starter_ids(F.col("picks")).alias("starting"),
        flagged_ids(F.col("picks"), "is_captain").alias("captains"),
    )
    best_lineups = select_best_lineups(
        full_squads(tables.managers, build_managers_pool(tables), ["position", "xp"])
    )
    chosen_starters = F.filter(
        "squad", lambda player: F.array_contains("starting", player["player_id"])
    )
    captain = F.get(
        F.filter(
            "chosen", lambda player: F.array(player["player_id"]) == F.col("captains")
        ),
        0,
    )
    chosen_score = F.when(
        is_legal_formation(F.col("chosen.position")),
        lineup_score(F.col("chosen.xp"), captain["xp"]),
    )
    return (
        best_lineups.join(chosen_lineups, "manager_id")
        .withColumn("chosen", chosen_starters)
        .select(
            "manager_id",
            chosen_score.alias("chosen_score"),
            lineup_score(F.col("eleven.xp")).alias("best_score"),
            current_team_score(F.col("squad")).alias("current_score"),
        )
        .withColumn("regret", F.round(F.col("best_score") - F.col("chosen_score"), 6))
    )


def squad_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each manager's starters who are unknown, have no match next gameweek or may not play."""
    tables = InputTables(spark, data_dir)
    next_gameweeks = get_next_gameweeks(tables.gameweeks)
    latest_stats = latest_per_player(with_next_gameweek(tables.stats, next_gameweeks))
    stats_with_club = latest_stats.join(
        tables.players.select(*PLAYER_KEY, "team_code"), PLAYER_KEY, "left"
    )
    stats_with_opponent = with_next_opponent(
        lookup(stats_with_club, tables.teams, CLUB_KEY, "left"),
        tables.fixtures,
        next_gameweeks,
    )
    chance_of_playing = F.coalesce(
        "chance_of_playing_next_round", F.lit(CERTAIN_TO_PLAY)
    )
    availability = stats_with_opponent.select(
        *PLAYER_KEY, "team_id", "is_home", chance_of_playing.alias("chance")
    )
    starters = (
        filter_seasons(tables.managers, next_gameweeks)
        .withColumn("captains", flagged_ids(F.col("picks"), "is_captain"))
        .select(
            "manager_id",
            "season",
            "captains",
            F.explode(starter_ids(F.col("picks"))).alias("player_id"),
        )
    )
    reason = (
        F.when(F.isnull("team_id"), "unknown")
        .when(F.isnull("is_home"), "blank")
        .when(F.col("chance") <= 0, "out")
        .when(F.col("chance") < CERTAIN_TO_PLAY, "doubtful")
    )
    is_captain = contains_player(F.col("captains"), F.col("player_id"))
    return (
        lookup(starters, availability, PLAYER_KEY, "left")
        .select(
            "manager_id",
            "player_id",
            reason.alias("reason"),
            "chance",
            is_captain.alias("is_captain"),
        )
        .dropna(subset="reason")
    )


def approx_manager_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile rank of each team's expected score, to within one percentage point.

    Scores are compared with 200 approximate quantiles, which avoids a global sort of the managers.
    """
    tables = InputTables(spark, data_dir)
    score = F.round(current_team_score(F.col("squad")), 6).alias("current_score")
    scores = stage(
        full_squads(tables.managers, build_managers_pool(tables), ["xp"]).select(
            "manager_id", "season", score
        )
    )
    probabilities = [
        step / _PERCENTILE_STEPS for step in range(1, _PERCENTILE_STEPS + 1)
    ]
    quantiles = F.percentile_approx(
        "current_score", probabilities, _PERCENTILE_ACCURACY
    )
    season_quantiles = scores.groupBy("season").agg(quantiles.alias("cuts"))
    num_quantiles_below = F.size(
        F.filter("cuts", lambda quantile: quantile < F.col("current_score"))
    )
    percentile = (num_quantiles_below * 100 / _PERCENTILE_STEPS).alias("percentile")
    return lookup(scores, season_quantiles, ["season"]).select(
        *scores.columns, percentile
    )
