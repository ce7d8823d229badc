"""DuckDB SQL reference query for the statistics inserted and updated in the last week of the feed."""

from touchline.plans.shared_sql import PLAYER_CTES
from touchline.schemas import PLAYERSTATS

_CORRECTED_MEASURES = ", ".join(
    f"CASE WHEN o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in sorted(
        PLAYERSTATS.keys()
        - {"season", "id", "gw", "stat_id", "updated_at", "landed_at"}
    )
)

STATISTICS_CHANGES = f"""
WITH {PLAYER_CTES},
last_week AS (
    FROM feed WHERE landed_at <= (SELECT max(landed_at) - INTERVAL 7 DAY FROM feed)
    QUALIFY row_number() OVER (PARTITION BY season, player_id, gw ORDER BY stat_id DESC) = 1
)
SELECT season, player_id, gw, CASE WHEN o.stat_id IS NULL THEN 'inserted' ELSE 'updated' END AS change,
       CASE WHEN o.stat_id IS NULL THEN [] ELSE [name FOR name IN [{_CORRECTED_MEASURES}] IF name IS NOT NULL] END AS corrected,
       o.stat_id AS old_stat_id, n.stat_id AS new_stat_id,
       o.event_points AS old_event_points, n.event_points AS new_event_points
FROM weekly n LEFT JOIN last_week o USING (season, player_id, gw)
WHERE o.stat_id IS DISTINCT FROM n.stat_id
"""
