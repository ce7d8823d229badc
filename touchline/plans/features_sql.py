"""DuckDB SQL equivalents of the feature engineering jobs."""

from touchline.operators.model import FEATURES
from touchline.plans.features import CORE_STATS
from touchline.plans.shared_sql import PLAYER_CTES, blend_weight

FEATURE_SNAPSHOT = f"""
WITH {PLAYER_CTES},
filled AS (
    SELECT * REPLACE (
        coalesce(chance_of_playing_next_round, 100) AS chance_of_playing_next_round,
        coalesce(corners_and_indirect_freekicks_order, 0) AS corners_and_indirect_freekicks_order,
        coalesce(direct_freekicks_order, 0) AS direct_freekicks_order,
        coalesce(penalties_order, 0) AS penalties_order
    ) FROM weekly
)
SELECT season, {", ".join(CORE_STATS)}, position, team_code, team_id, team_name, team_elo,
       opponent_team_id, opponent_elo, is_home, team_elo - opponent_elo AS elo_diff
FROM filled JOIN upcoming USING (season) JOIN listed USING (season, player_id)
LEFT JOIN (SELECT * RENAME (gw AS next_gw) FROM opponents) USING (season, next_gw, team_code)
"""

SCORING_FEATURES = f"""
WITH {PLAYER_CTES},
linked AS (
    SELECT *, coalesce(prior_ppg, 2.0) AS ppg_last_season, {blend_weight("next_gw - 1")} AS weight
    FROM latest JOIN upcoming USING (season) JOIN listed USING (season, player_id)
    LEFT JOIN (SELECT * RENAME (gw AS next_gw) FROM opponents) USING (season, next_gw, team_code)
    LEFT JOIN priors USING (season, web_name)
)
SELECT season, player_id, next_gw, web_name, ppg_last_season, {", ".join(FEATURES)}
FROM (
    SELECT * REPLACE (weight * ppg_last_season + (1 - weight) * form AS form, coalesce(is_home::INT, 0) AS is_home)
    FROM linked
)
"""

PRIOR_SEASON_LINK = f"""
WITH {PLAYER_CTES}
SELECT season, player_id, web_name, prior_season, coalesce(namesakes, 0) AS namesakes, prior_player_id,
       coalesce(prior_ppg, 2.0) AS ppg_last_season, prior_ppg IS NULL AS defaulted
FROM players JOIN season_before USING (season) LEFT JOIN priors USING (season, web_name)
"""

BLENDED_FORM_HISTORY = f"""
WITH {PLAYER_CTES}
SELECT season, player_id, gw, form, coalesce(prior_ppg, 2.0) AS ppg_last_season,
       {blend_weight("gw")} AS weight_last_season,
       weight_last_season * ppg_last_season + (1 - weight_last_season) * form AS blended_form
FROM (SELECT * EXCLUDE (web_name) FROM weekly) JOIN players USING (season, player_id)
LEFT JOIN priors USING (season, web_name)
"""

PLAYER_GAMEWEEK_LOOKUP = f"""
WITH {PLAYER_CTES}
SELECT season, player_id, listed_name AS web_name, gw, total_points, bps, form
FROM weekly JOIN listed USING (season, player_id)
WHERE gw = 38 AND listed_name IN (SELECT web_name FROM manager_prefs)
"""
