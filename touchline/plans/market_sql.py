"""DuckDB SQL equivalents of the market jobs, using direct pairwise comparison of players."""

from touchline.plans.shared_sql import VALID_POSITIONS, MANAGER_CTES, PLAYER_CTES

PLAYER_POOL = f"WITH {PLAYER_CTES} SELECT * EXCLUDE (team_code, price) FROM pool"

VALUE_FRONTIER = f"""
WITH {PLAYER_CTES},
unbeaten AS (
    FROM pool p WHERE position IN {VALID_POSITIONS} AND NOT EXISTS (
        FROM pool r WHERE r.season = p.season AND r.position = p.position
            AND r.now_cost <= p.now_cost AND r.xp >= p.xp AND (r.now_cost < p.now_cost OR r.xp > p.xp)
    )
)
SELECT season, player_id, position, now_cost, xp,
       xp - (SELECT arg_max(c.xp, c.now_cost) FROM unbeaten c
             WHERE c.season = u.season AND c.position = u.position AND c.now_cost < u.now_cost) AS extra_xp
FROM unbeaten u
"""

BEST_UNOWNED_PLAYERS = f"""
WITH {MANAGER_CTES}
SELECT manager_id, position,
       (row_number() OVER (PARTITION BY manager_id, position ORDER BY xp DESC, player_id))::INT AS rank,
       player_id, now_cost, xp
FROM managers JOIN pool USING (season) ANTI JOIN owned USING (manager_id, player_id)
WHERE position IN {VALID_POSITIONS}
QUALIFY rank <= 3
"""

UPGRADE_OPTIONS = f"""
WITH {MANAGER_CTES},
per_club AS (SELECT manager_id, team_code, count(*) AS held FROM full_squads GROUP BY ALL)
SELECT s.manager_id, s.player_id AS sell_id, b.player_id AS buy_id, b.xp - s.xp AS xp_gain,
       (s.price + m.transfers.bank - b.price) / 10 AS bank_after
FROM full_squads s
JOIN managers m ON m.manager_id = s.manager_id
JOIN pool b ON b.season = s.season AND b.position = s.position AND b.xp > s.xp AND b.price <= s.price + m.transfers.bank
ANTI JOIN owned o ON o.manager_id = s.manager_id AND o.player_id = b.player_id
LEFT JOIN per_club c ON c.manager_id = s.manager_id AND c.team_code = b.team_code
WHERE coalesce(c.held, 0) - (b.team_code = s.team_code)::INT <= 2
QUALIFY row_number() OVER (PARTITION BY s.manager_id, s.player_id ORDER BY b.xp DESC, b.price, b.player_id) = 1
"""
