"""DuckDB SQL for the squad validation and scoring jobs."""

from touchline.plans.shared_sql import (
    MANAGER_CTES,
    MEETS_QUOTAS,
    RESPONSE_CTES,
    best_elevens_cte,
)

_BUDGETS_CTE = """
budgets AS (
    SELECT manager_id, count(price)::INT AS priced, (count(owned.player_id) - count(price))::INT AS unpriced,
           coalesce(sum(price), 0) AS value_tenths, any_value(transfers).bank AS bank_tenths,
           any_value(transfers)."limit" AS free_transfers
    FROM managers LEFT JOIN owned USING (manager_id, season) LEFT JOIN pool USING (season, player_id)
    GROUP BY manager_id
)"""

_LINEUP_CHECK_CTES = """
starting AS (
    SELECT DISTINCT manager_id, season, player_id FROM stored_picks
    WHERE slot BETWEEN 1 AND 11 AND player_id IS NOT NULL
),
formations AS (
    SELECT manager_id, count(starting.player_id)::INT AS starters,
           (count(*) FILTER (position = 'Goalkeeper'))::INT AS goalkeepers,
           (count(*) FILTER (position = 'Defender'))::INT AS defenders,
           (count(*) FILTER (position = 'Midfielder'))::INT AS midfielders,
           (count(*) FILTER (position = 'Forward'))::INT AS forwards
    FROM managers LEFT JOIN starting USING (manager_id, season) LEFT JOIN players USING (season, player_id)
    GROUP BY manager_id
),
captains AS (
    SELECT manager_id, min(player_id) AS player_id FROM stored_picks WHERE is_captain
    GROUP BY ALL HAVING count(*) = 1
),
vices AS (
    SELECT manager_id, min(player_id) AS player_id FROM stored_picks WHERE is_vice_captain
    GROUP BY ALL HAVING count(*) = 1
),
lineup_checks AS (
    SELECT *, starters = 11 AND goalkeepers + defenders + midfielders + forwards = 11 AND goalkeepers = 1
               AND defenders >= 3 AND midfielders >= 2 AND forwards >= 1 AS formation_ok,
           manager_id IN (SELECT manager_id FROM captains JOIN starting USING (manager_id, player_id)) AS captain_ok,
           manager_id IN (
               SELECT manager_id FROM vices JOIN starting USING (manager_id, player_id)
               ANTI JOIN (FROM stored_picks WHERE is_captain) USING (manager_id, player_id)
           ) AS vice_ok
    FROM formations
)"""

SQUAD_BUDGET = f"""
WITH {MANAGER_CTES}, {_BUDGETS_CTE}
SELECT manager_id, priced, unpriced, value_tenths / 10 AS squad_value, bank_tenths / 10 AS bank,
       (value_tenths + bank_tenths) / 10 AS budget, free_transfers
FROM budgets
"""

CHECK_SQUADS = f"""
WITH {MANAGER_CTES},
described AS (
    SELECT *, count(team_code) OVER (PARTITION BY manager_id, team_code) AS clubmates
    FROM owned LEFT JOIN (SELECT *, true AS is_known FROM players) USING (season, player_id)
),
checks AS (
    SELECT manager_id, coalesce(any_value(len(picks)), 0) = 15 AND count(player_id) = 15 AS size_ok,
           (count(player_id) - count(is_known))::INT AS unknown_players, {MEETS_QUOTAS} AS positions_ok,
           list_sort(coalesce(list(DISTINCT team_code) FILTER (clubmates > 3), [])) AS crowded_clubs
    FROM managers LEFT JOIN described USING (manager_id) GROUP BY manager_id
)
SELECT *, size_ok AND positions_ok AND len(crowded_clubs) = 0 AS legal FROM checks
"""

CHECK_LINEUPS = f"""
WITH {MANAGER_CTES}, {_LINEUP_CHECK_CTES}
SELECT *, formation_ok AND captain_ok AND vice_ok AS legal FROM lineup_checks
"""

CHECK_SQUAD_CHANGES = f"""
WITH {MANAGER_CTES}, {RESPONSE_CTES}, {_BUDGETS_CTE},
submitted AS (
    SELECT manager_id, season, max(response_id) AS response_id
    FROM usable JOIN managers USING (manager_id, season) WHERE usable.fetched_at > managers.fetched_at GROUP BY ALL
),
described AS (
    SELECT *, count(team_code) OVER (PARTITION BY manager_id, team_code) AS clubmates
    FROM submitted JOIN document_picks USING (response_id) LEFT JOIN pool USING (season, player_id)
),
checks AS (
    SELECT manager_id, response_id, CASE WHEN count(price) = 15 THEN sum(price) END AS cost_tenths,
           {MEETS_QUOTAS} AS positions_ok, max(clubmates) <= 3 AS clubs_ok
    FROM described GROUP BY manager_id, response_id
)
SELECT manager_id, response_id, cost_tenths / 10 AS cost, (value_tenths + bank_tenths) / 10 AS budget,
       cost_tenths <= value_tenths + bank_tenths AS budget_ok, positions_ok, clubs_ok
FROM checks JOIN budgets USING (manager_id)
"""

BEST_LINEUP_SHEET = f"""
WITH {MANAGER_CTES}, {best_elevens_cte("full_squads", "manager_id")},
sheet AS (
    SELECT manager_id, player_id, web_name, position, now_cost, s.xp * if(place = 1, 2, 1) AS shown_xp,
           CASE WHEN place = 1 THEN 'CAPTAIN' WHEN place = 2 THEN 'VICE'
                WHEN place > 2 THEN 'STARTER' ELSE 'Sub' END AS role
    FROM by_position s LEFT JOIN elevens USING (manager_id, player_id)
)
SELECT *, (row_number() OVER (PARTITION BY manager_id ORDER BY role DESC, player_id))::INT AS line_no FROM sheet
"""

LINEUP_SCORES = f"""
WITH {MANAGER_CTES}, {_LINEUP_CHECK_CTES}, {best_elevens_cte("full_squads", "manager_id")},
best AS (SELECT manager_id, sum(xp) + max(xp) AS best_score FROM elevens GROUP BY manager_id),
chosen AS (
    SELECT manager_id, sum(xp * if(is_captain, 2, 1)) AS chosen_score
    FROM full_squads JOIN lineup_checks USING (manager_id)
    WHERE formation_ok AND captain_ok AND slot BETWEEN 1 AND 11 GROUP BY manager_id
),
unformed AS (SELECT manager_id, list_sum(max(xp, 11)) + max(xp) AS current_score FROM full_squads GROUP BY manager_id)
SELECT manager_id, chosen_score, best_score, current_score, round(best_score - chosen_score, 6) + 0 AS regret
FROM best JOIN unformed USING (manager_id) LEFT JOIN chosen USING (manager_id)
"""

SQUAD_RISK_ALERTS = f"""
WITH {MANAGER_CTES},
starting AS (
    SELECT manager_id, season, player_id, coalesce(bool_or(is_captain), false) AS is_captain
    FROM stored_picks WHERE player_id IS NOT NULL GROUP BY ALL HAVING bool_or(slot BETWEEN 1 AND 11)
),
chances AS (SELECT season, player_id, coalesce(chance_of_playing_next_round, 100) AS chance FROM latest)
SELECT manager_id, player_id,
       CASE WHEN chance IS NULL OR team_id IS NULL THEN 'unknown' WHEN is_home IS NULL THEN 'blank'
            WHEN chance <= 0 THEN 'out' WHEN chance < 100 THEN 'doubtful' END AS reason,
       chance, is_captain
FROM starting JOIN upcoming USING (season)
LEFT JOIN chances USING (season, player_id) LEFT JOIN listed USING (season, player_id)
LEFT JOIN (SELECT * RENAME (gw AS next_gw) FROM opponents) USING (season, next_gw, team_code)
WHERE reason IS NOT NULL
"""
