"""DuckDB reference queries for the player streaming tables after the full statistics feed is processed."""

from touchline.plans.shared_sql import PLAYER_CTES

STREAM_LATEST_PLAYER_STATE = f"""
WITH {PLAYER_CTES}
SELECT season, player_id, gw, stat_id, web_name, now_cost, selected_by_percent, form, ep_next, total_points, status,
       chance_of_playing_next_round
FROM latest
"""

STREAM_TRAINING_ROWS = f"""
WITH {PLAYER_CTES}
SELECT season, player_id, gw, stat_id, event_points, total_points, now_cost, form, position, team_id, team_elo,
       opponent_elo, is_home
FROM training
"""

STREAM_PRICE_CHANGES = f"""
WITH {PLAYER_CTES},
prices AS (SELECT season, player_id, gw, round(now_cost * 10)::BIGINT AS price FROM weekly WHERE now_cost IS NOT NULL)
SELECT season, player_id, gw, lag(gw) OVER history AS previous_gw, lag(price) OVER history / 10 AS old_cost,
       price / 10 AS new_cost, price - lag(price) OVER history AS change_tenths
FROM prices
WINDOW history AS (PARTITION BY season, player_id ORDER BY gw)
QUALIFY change_tenths <> 0
"""

STREAM_FEED_HEALTH = """
SELECT updated_at::DATE AS update_day, count(*) AS deliveries, count(DISTINCT stat_id) AS versions,
       count(DISTINCT (season, id)) AS players_seen, count(DISTINCT stat_id) FILTER (delay > 3600) AS late_versions,
       max(delay) AS max_delay_seconds
FROM (SELECT *, floor((epoch_us(landed_at) - epoch_us(updated_at)) / 1000000)::BIGINT AS delay FROM playerstats)
GROUP BY ALL
"""

WATCHLIST_STATE = f"""
SELECT * FROM ({STREAM_LATEST_PLAYER_STATE})
JOIN (
    SELECT season, player_id, count(DISTINCT manager_id) AS watchers
    FROM manager_prefs JOIN managers USING (manager_id) WHERE kind = 'consider' GROUP BY season, player_id
) USING (season, player_id)
"""
