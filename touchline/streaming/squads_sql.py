"""DuckDB reference queries for the squad streaming tables after all squad documents are processed."""

from touchline.plans.shared_sql import PLAYER_CTES, RESPONSE_CTES, best_elevens_cte

STREAM_OWNERSHIP = f"""
WITH {RESPONSE_CTES},
live AS (FROM fielded QUALIFY row_number() OVER (PARTITION BY manager_id, season ORDER BY gw DESC) = 1)
SELECT season, player_id, count(*) AS owners, count(*) FILTER (is_captain) AS captains
FROM live JOIN document_picks USING (response_id) GROUP BY ALL
"""

STREAM_LINEUP_ADVICE = f"""
WITH {PLAYER_CTES}, {RESPONSE_CTES},
arrived AS (
    SELECT response_id, player_id, position, xp
    FROM usable JOIN document_picks USING (response_id) JOIN pool USING (season, player_id)
),
{best_elevens_cte("arrived", "response_id")}
SELECT response_id, manager_id, list(player_id ORDER BY player_id) AS starters,
       min(player_id) FILTER (place = 1) AS captain, min(player_id) FILTER (place = 2) AS vice,
       sum(xp) + max(xp) AS score
FROM elevens JOIN usable USING (response_id) GROUP BY ALL
"""
