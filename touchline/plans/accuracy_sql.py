"""DuckDB SQL reference queries for the accuracy metrics."""

from touchline.plans.shared_sql import PLAYER_CTES, blend_weight

_FORECAST_ACTUAL_CTES = f"""{PLAYER_CTES},
followed AS (
    SELECT w.season, w.player_id, w.gw, w.form, w.ep_next AS forecast, n.event_points AS actual
    FROM weekly w JOIN weekly n ON n.season = w.season AND n.player_id = w.player_id AND n.gw = w.gw + 1
    WHERE n.event_points IS NOT NULL
),
paired AS (FROM followed WHERE forecast IS NOT NULL)"""

FORECAST_ERROR_METRICS = f"""
WITH {_FORECAST_ACTUAL_CTES},
levels AS (
    SELECT 'position' AS level, season, coalesce(position, 'none') AS position, forecast, actual
    FROM paired LEFT JOIN players USING (season, player_id)
    UNION ALL SELECT 'season', season, 'all', forecast, actual FROM paired
    UNION ALL SELECT 'total', 'all', 'all', forecast, actual FROM paired
)
SELECT level, season, position, count(*) AS pairs, avg(forecast - actual) AS bias, avg(abs(forecast - actual)) AS mae,
       sqrt(avg((forecast - actual) ** 2)) AS rmse,
       CASE WHEN min(actual) < max(actual) THEN 1 - avg((forecast - actual) ** 2) / var_pop(actual) END AS r2
FROM levels GROUP BY ALL
"""

LEADERBOARD_HIT_RATE = f"""
WITH {_FORECAST_ACTUAL_CTES},
marked AS (
    SELECT *, row_number() OVER (PARTITION BY season, gw ORDER BY forecast DESC, player_id) <= 50 AS is_tip,
           row_number() OVER (PARTITION BY season, gw ORDER BY actual DESC, player_id) <= 50 AS is_best
    FROM paired
)
SELECT season, gw + 1 AS gw, (count(*) FILTER (is_tip))::INT AS tipped,
       (count(*) FILTER (is_tip AND is_best))::INT AS hits,
       (sum(actual) FILTER (is_tip))::BIGINT AS tipped_points, (sum(actual) FILTER (is_best))::BIGINT AS best_points
FROM marked GROUP BY ALL
"""

BLEND_WEIGHT_BACKTEST = f"""
WITH {_FORECAST_ACTUAL_CTES},
trials AS (
    SELECT gw, form, actual, coalesce(prior_ppg, 2.0) AS ppg, unnest([0, 20, 40, 60, 85, 100]) AS weight_pct
    FROM followed JOIN players USING (season, player_id) LEFT JOIN priors USING (season, web_name)
    WHERE form IS NOT NULL AND season > (SELECT min(season) FROM playerstats)
)
SELECT gw, weight_pct, count(*) AS cases,
       sqrt(avg(((weight_pct * ppg + (100 - weight_pct) * form) / 100 - actual) ** 2)) AS rmse,
       weight_pct = round(100 * {blend_weight("gw")}) AS scheduled
FROM trials GROUP BY gw, weight_pct
"""
