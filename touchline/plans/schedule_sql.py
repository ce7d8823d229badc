"""DuckDB SQL for the schedule and fixture jobs."""

from touchline.plans.shared_sql import PLAYER_CTES

CLUB_SCHEDULE = f"""
WITH {PLAYER_CTES},
weeks AS (SELECT *, unnest(range(1, 39))::INT AS gw FROM clubs),
counted AS (
    SELECT w.season, w.team_code, w.gw, w.team_id, count(f.gw)::INT AS matches
    FROM weeks w LEFT JOIN (SELECT DISTINCT season, gw, home_team, away_team FROM fixtures) f
        ON f.season = w.season AND f.gw = w.gw AND w.team_id IN (f.home_team, f.away_team)
    GROUP BY ALL
)
SELECT season, team_code, gw, team_id, matches,
       CASE WHEN loaded.gw IS NULL THEN 'missing' WHEN matches = 0 THEN 'blank'
            WHEN matches = 1 THEN 'single' ELSE 'double' END AS kind,
       opponent_team_id, opponent_elo, is_home
FROM counted LEFT JOIN loaded USING (season, gw) LEFT JOIN opponents USING (season, gw, team_code)
"""

FIXTURE_OUTLOOK = f"""
WITH {PLAYER_CTES},
outlook AS (
    SELECT c.season, c.team_code, next_gw, (greatest(least(5, 39 - next_gw), 0) - count(o.gw))::INT AS blanks,
           (count(*) FILTER (is_home))::INT AS home_games, round(avg(opponent_elo), 6) AS mean_opponent_elo
    FROM clubs c JOIN upcoming USING (season)
    LEFT JOIN opponents o
        ON o.season = c.season AND o.team_code = c.team_code AND o.gw BETWEEN next_gw AND least(next_gw + 4, 38)
    GROUP BY c.season, c.team_code, next_gw
)
SELECT *, row_number() OVER (PARTITION BY season ORDER BY mean_opponent_elo NULLS LAST, team_code) AS rank FROM outlook
"""

OPPONENT_STRENGTH_EFFECT = f"""
WITH {PLAYER_CTES}
SELECT position, is_home, floor((team_elo - opponent_elo) / 100)::BIGINT * 100 AS elo_band, count(*) AS player_weeks,
       avg(event_points) AS mean_points, max(event_points) AS max_points
FROM weekly JOIN listed USING (season, player_id) JOIN opponents USING (season, gw, team_code)
WHERE event_points IS NOT NULL AND position IS NOT NULL AND team_elo - opponent_elo IS NOT NULL
GROUP BY ALL
"""
