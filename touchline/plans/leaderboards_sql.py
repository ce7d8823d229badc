"""DuckDB SQL equivalents of the leaderboard jobs."""

from touchline.plans.shared_sql import PLAYER_CTES

_FORECAST_COLUMNS = """team_name, position, now_cost, ep_next AS xp,
    (CASE WHEN position IN ('Defender', 'DEF') AND defensive_contribution_per_90 >= 10 THEN 2
          WHEN position IN ('Midfielder', 'MID') AND defensive_contribution_per_90 >= 12 THEN 2
          ELSE 0 END)::DOUBLE AS defensive_bonus,
    round(ep_next + defensive_bonus, 6) AS xp_adjusted"""


def _build_ranking_query(partition_by: str) -> str:
    return f"""
WITH {PLAYER_CTES},
forecasts AS (
    SELECT season, player_id, web_name, {_FORECAST_COLUMNS}
    FROM latest JOIN upcoming USING (season) JOIN listed USING (season, player_id)
)
SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY xp_adjusted DESC NULLS LAST, player_id) AS rank
FROM forecasts"""


TOP_PREDICTIONS = f"{_build_ranking_query('season')} QUALIFY rank <= 50"

TOP_BY_POSITION = f"""{_build_ranking_query("season, position")}
QUALIFY rank <= CASE WHEN position = 'Goalkeeper' THEN 5
                     WHEN position IN ('Defender', 'Midfielder', 'Forward') THEN 10 END
"""

BONUS_RECIPIENTS = f"{_build_ranking_query('season')} QUALIFY defensive_bonus > 0"

PUBLISH_PREDICTIONS = f"""
WITH {PLAYER_CTES},
forecasts AS (
    SELECT season, weekly.gw + 1 AS gw, player_id, listed_name AS web_name, {_FORECAST_COLUMNS}
    FROM weekly JOIN listed USING (season, player_id) WHERE weekly.gw BETWEEN 1 AND 37
)
SELECT *, row_number() OVER (PARTITION BY season, gw ORDER BY xp_adjusted DESC NULLS LAST, player_id) AS rank
FROM forecasts
"""
