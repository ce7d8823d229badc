"""DuckDB SQL equivalents of the squad history jobs."""

from touchline.plans.shared_sql import PLAYER_CTES, RESPONSE_CTES

_HISTORY_CTES = f"""{PLAYER_CTES}, {RESPONSE_CTES},
played AS (SELECT DISTINCT season, gw FROM playerstats),
scored AS (SELECT season, gw, player_id, event_points FROM weekly),
fielded_picks AS (
    SELECT manager_id, season, gw, player_id, slot BETWEEN 1 AND 11 AS starts, is_captain,
           coalesce(event_points, 0) AS points
    FROM fielded JOIN document_picks USING (response_id) LEFT JOIN scored USING (season, gw, player_id)
),
changes AS (
    SELECT n.manager_id, n.season, n.gw, o.gw AS previous_gw,
           list_sort([id FOR id IN o.elements IF NOT list_contains(n.elements, id)]) AS sold,
           list_sort([id FOR id IN n.elements IF NOT list_contains(o.elements, id)]) AS bought, o.free_transfers
    FROM fielded n ASOF JOIN fielded o ON o.manager_id = n.manager_id AND o.season = n.season AND n.gw > o.gw
),
trades AS (
    SELECT manager_id, season, gw, unnest(bought) AS player_id, 'in' AS way FROM changes WHERE previous_gw = gw - 1
    UNION ALL SELECT manager_id, season, gw, unnest(sold), 'out' FROM changes WHERE previous_gw = gw - 1
)"""

TRANSFER_HISTORY = f"""
WITH {_HISTORY_CTES}
SELECT *, (4 * (len(bought) - free_transfers))::INT AS hit_linear, if(hit_linear < 0, 0, hit_linear) AS hit_clamped
FROM changes
"""

TRANSFER_MARKET_FLOW = f"""
WITH {_HISTORY_CTES}
SELECT season, gw, player_id, count(*) FILTER (way = 'held') AS owners, count(*) FILTER (way = 'in') AS buys,
       count(*) FILTER (way = 'out') AS sells, buys - sells AS net
FROM (FROM trades UNION ALL SELECT manager_id, season, gw, player_id, 'held' FROM fielded_picks)
GROUP BY season, gw, player_id
"""

TRANSFER_PAYOFF = f"""
WITH {_HISTORY_CTES},
charged AS (
    SELECT manager_id, season, count(*) AS moves, sum(len(bought))::BIGINT AS buys,
           sum(greatest(4 * (len(bought) - free_transfers), 0))::BIGINT AS hits
    FROM changes JOIN played USING (season, gw) WHERE previous_gw = gw - 1 AND len(bought) > 0 GROUP BY ALL
),
earned AS (
    SELECT manager_id, season, coalesce(sum(event_points) FILTER (way = 'in'), 0)::BIGINT AS points_in,
           coalesce(sum(event_points) FILTER (way = 'out'), 0)::BIGINT AS points_out
    FROM trades LEFT JOIN scored USING (season, gw, player_id) GROUP BY ALL
)
SELECT manager_id, season, moves, buys, points_in, points_out, hits, points_in - points_out - hits AS payoff
FROM charged JOIN earned USING (manager_id, season)
"""

SQUAD_VALUE_HISTORY = f"""
WITH {_HISTORY_CTES},
prices AS (
    SELECT u.response_id, u.manager_id, u.season, u.gw, p.player_id,
           round(10 * arg_max(f.now_cost, (f.gw::HUGEINT * 18446744073709551616) + f.stat_id)) AS price
    FROM usable u JOIN document_picks p USING (response_id)
    LEFT JOIN (FROM feed WHERE now_cost IS NOT NULL) f
        ON f.season = u.season AND f.player_id = p.player_id AND f.updated_at <= u.fetched_at
    GROUP BY ALL
)
SELECT response_id, manager_id, season, gw, count(price)::INT AS priced, sum(price) / 10 AS squad_value
FROM prices GROUP BY ALL
"""

MANAGER_STANDINGS = f"""
WITH {_HISTORY_CTES},
weeks AS (
    SELECT manager_id, season, gw, sum(if(starts, points * if(is_captain, 2, 1), 0))::BIGINT AS gw_points
    FROM fielded_picks JOIN played USING (season, gw) GROUP BY ALL
),
totals AS (
    SELECT *, (sum(gw_points) OVER (PARTITION BY manager_id, season ORDER BY gw))::BIGINT AS season_points FROM weeks
)
SELECT *, rank() OVER (PARTITION BY season, gw ORDER BY season_points DESC) AS rank FROM totals
"""

CAPTAINCY_REVIEW = f"""
WITH {_HISTORY_CTES},
starting AS (
    SELECT p.*, row_number() OVER (squad ORDER BY w.ep_next DESC NULLS LAST, p.player_id) = 1 AS is_advised,
           row_number() OVER (squad ORDER BY p.points DESC) = 1 AS is_best
    FROM fielded_picks p JOIN played USING (season, gw)
    LEFT JOIN weekly w ON w.season = p.season AND w.player_id = p.player_id AND w.gw = p.gw - 1
    WHERE p.starts AND p.gw > 1
    WINDOW squad AS (PARTITION BY p.manager_id, p.season, p.gw)
    QUALIFY sum(p.is_captain::INT) OVER squad = 1
)
SELECT season, gw, count(*) FILTER (is_captain) AS squads, count(*) FILTER (is_captain AND is_advised) AS followed,
       (sum(points) FILTER (is_captain))::BIGINT AS chosen_points,
       (sum(points) FILTER (is_advised))::BIGINT AS advised_points,
       (sum(points) FILTER (is_best))::BIGINT AS best_points
FROM starting GROUP BY ALL
"""
