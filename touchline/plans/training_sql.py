"""DuckDB SQL equivalents of the training table jobs."""

from touchline.operators.model import FEATURES, TARGET
from touchline.plans.shared_sql import IS_COMPLETE, PLAYER_CTES
from touchline.schemas import TRAINING

BUILD_TRAINING_TABLE = f"""
WITH {PLAYER_CTES}
SELECT {", ".join(TRAINING)} FROM (SELECT * REPLACE (listed_name AS web_name) FROM training)
"""

REFRESH_TRAINING_TABLE = f"""
WITH {PLAYER_CTES},
landings AS (SELECT season, gw, min(landed_at) AS first_at, max(landed_at) AS last_at FROM playerstats GROUP BY ALL),
actions AS (
    SELECT season, gw, max(last_at) OVER () - INTERVAL 7 DAY AS cutoff,
           CASE WHEN first_at > cutoff THEN 'new' WHEN last_at <= cutoff THEN 'untouched' ELSE 'rebuilt' END AS action
    FROM landings
)
SELECT season, gw, action, count(*) AS training_rows, count(is_home) AS with_fixture,
       coalesce(sum(event_points), 0)::BIGINT AS points
FROM training JOIN actions USING (season, gw) GROUP BY ALL
"""

GAMEWEEK_LOAD_STATUS = """
WITH weeks AS (
    SELECT season, unnest(range(1, 39))::INT AS gw
    FROM (SELECT season FROM playerstats UNION SELECT season FROM fixtures)
),
counts AS (
    SELECT *, (SELECT count(*) FROM fixtures f WHERE f.season = w.season AND f.gw = w.gw) AS fixture_rows,
           (SELECT count(DISTINCT id) FROM playerstats s WHERE s.season = w.season AND s.gw = w.gw) AS player_rows
    FROM weeks w
)
SELECT season, gw, if(fixture_rows > 0, 'loaded', 'failed') AS status, fixture_rows, player_rows,
       if(fixture_rows > 0, 0, player_rows) AS rows_left_out
FROM counts
"""

_COLUMN_PROFILES = "\nUNION ALL\n".join(
    f"""SELECT season, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
       min({name}::DOUBLE) AS min_value, max({name}::DOUBLE) AS max_value, avg({name}::DOUBLE) AS mean_value
FROM training GROUP BY season"""
    for name in (*FEATURES, TARGET)
)
TRAINING_TABLE_PROFILE = f"WITH {PLAYER_CTES}\n{_COLUMN_PROFILES}"

TRAINING_ROW_LOSSES = f"""
WITH {PLAYER_CTES},
numbered AS (SELECT *, row_number() OVER (PARTITION BY season, player_id, gw ORDER BY stat_id DESC) AS age FROM feed)
SELECT s.season, s.gw,
       CASE WHEN age > 1 THEN 'superseded' WHEN p.player_id IS NULL THEN 'no_player'
            WHEN c.team_code IS NULL THEN 'no_club' WHEN l.gw IS NULL THEN 'failed_gameweek'
            WHEN o.gw IS NULL THEN 'blank' WHEN {IS_COMPLETE} THEN 'used' ELSE 'incomplete' END AS reason,
       count(*) AS row_count
FROM numbered s
LEFT JOIN players p ON p.season = s.season AND p.player_id = s.player_id
LEFT JOIN clubs c ON c.season = s.season AND c.team_code = p.team_code
LEFT JOIN loaded l ON l.season = s.season AND l.gw = s.gw
LEFT JOIN opponents o ON o.season = s.season AND o.gw = s.gw AND o.team_code = c.team_code
GROUP BY ALL
"""

POINTS_RECONCILIATION = f"""
WITH {PLAYER_CTES}
SELECT w.season, w.player_id, w.gw, if(w.gw = 1, 0, b.total_points) AS previous_total, w.event_points, w.total_points,
       w.total_points::BIGINT - previous_total - w.event_points AS difference
FROM weekly w LEFT JOIN weekly b ON b.season = w.season AND b.player_id = w.player_id AND b.gw = w.gw - 1
WHERE difference <> 0
"""
