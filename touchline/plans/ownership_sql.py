"""DuckDB SQL for the ownership counts."""

from touchline.plans.shared_sql import MANAGER_CTES, RESPONSE_CTES

PLAYER_OWNERSHIP = f"""
WITH {MANAGER_CTES},
field AS (SELECT season, count(*) AS size FROM managers GROUP BY season)
SELECT season, player_id, count(DISTINCT manager_id) AS owners,
       count(DISTINCT manager_id) FILTER (slot BETWEEN 1 AND 11) AS starters,
       count(DISTINCT manager_id) FILTER (slot BETWEEN 1 AND 11 AND is_captain) AS captains,
       100 * owners / size AS owned_pct, 100 * (starters + captains) / size AS effective_pct
FROM players JOIN field USING (season) LEFT JOIN stored_picks USING (season, player_id)
GROUP BY season, player_id, size
"""

APPROX_POPULAR_PAIRS = f"""
WITH {MANAGER_CTES}
SELECT a.season, a.player_id AS player_a, b.player_id AS player_b, count(*) AS owners
FROM owned a JOIN owned b ON a.manager_id = b.manager_id AND a.player_id < b.player_id
GROUP BY a.season, a.player_id, b.player_id
QUALIFY row_number() OVER (PARTITION BY a.season ORDER BY count(*) DESC, a.player_id, b.player_id) <= 100
"""

# The exact distinct counts that the theta sketches approximate.
EXACT_OWNERS_TO_DATE = f"""
WITH {RESPONSE_CTES},
held AS (SELECT DISTINCT season, player_id, gw, manager_id FROM usable JOIN document_picks USING (response_id))
SELECT DISTINCT season, player_id, gw,
       count(DISTINCT manager_id) OVER (PARTITION BY season, player_id ORDER BY gw) AS owners_to_date
FROM held
"""
