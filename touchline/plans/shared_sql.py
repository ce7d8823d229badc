"""DuckDB CTEs and SQL expressions shared by the job queries. Unreferenced CTEs are not evaluated."""

from touchline.operators.model import FEATURES, TARGET
from touchline.schemas import MEASURES


def finite_or_null(column: str) -> str:
    """Return a SQL expression that replaces NaN and infinite values in ``column`` with null."""
    return f"CASE WHEN isfinite({column}) THEN {column} END"


def blend_weight(gw: str) -> str:
    """Return a SQL expression for the prior season's blend weight after gameweek ``gw``."""
    return f"(CASE WHEN {gw} <= 3 THEN 0.85 WHEN {gw} BETWEEN 5 AND 10 THEN 0.6 ELSE 0 END)::DOUBLE"


_FINITE_MEASURES = ", ".join(
    f"{finite_or_null(name)} AS {name}"
    for name, data_type in MEASURES.items()
    if data_type == "double"
)

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in (*FEATURES, TARGET))

VALID_POSITIONS = "('Goalkeeper', 'Defender', 'Midfielder', 'Forward')"

MEETS_QUOTAS = """(count(*) FILTER (position = 'Goalkeeper') = 2 AND count(*) FILTER (position = 'Defender') = 5
    AND count(*) FILTER (position = 'Midfielder') = 5 AND count(*) FILTER (position = 'Forward') = 3)"""

PLAYER_CTES = f"""
feed AS (SELECT id AS player_id, * EXCLUDE (id) REPLACE ({_FINITE_MEASURES}) FROM playerstats),
weekly AS (FROM feed QUALIFY row_number() OVER (PARTITION BY season, player_id, gw ORDER BY stat_id DESC) = 1),
latest AS (FROM weekly QUALIFY row_number() OVER (PARTITION BY season, player_id ORDER BY gw DESC) = 1),
clubs AS (SELECT season, code AS team_code, id AS team_id, name AS team_name, {finite_or_null("elo")} AS team_elo FROM teams),
listed AS (
    SELECT season, player_id, web_name AS listed_name, position, team_code, team_id, team_name, team_elo
    FROM players JOIN clubs USING (season, team_code)
),
opponents AS (
    SELECT c.season, f.gw, c.team_code, coalesce(f.home_team = c.team_id, false) AS is_home,
           CASE WHEN f.home_team = c.team_id THEN f.away_team ELSE f.home_team END AS opponent_team_id,
           CASE WHEN f.home_team = c.team_id THEN {finite_or_null("f.away_team_elo")}
                ELSE {finite_or_null("f.home_team_elo")} END AS opponent_elo
    FROM clubs c JOIN fixtures f ON f.season = c.season AND c.team_id IN (f.home_team, f.away_team)
    QUALIFY row_number() OVER (PARTITION BY c.season, f.gw, c.team_code ORDER BY f.fixture_seq) = 1
),
loaded AS (SELECT DISTINCT season, gw FROM fixtures WHERE gw BETWEEN 1 AND 38),
upcoming AS (SELECT season, min(id) AS next_gw FROM gameweeks WHERE is_next GROUP BY season),
training AS (
    FROM weekly JOIN listed USING (season, player_id) JOIN loaded USING (season, gw)
    LEFT JOIN opponents USING (season, gw, team_code)
),
examples AS (SELECT * REPLACE (is_home::INT AS is_home) FROM training WHERE {IS_COMPLETE}),
season_before AS (
    SELECT later.season, max(earlier.season) AS prior_season
    FROM (SELECT DISTINCT season FROM players) later
    JOIN (SELECT DISTINCT season FROM playerstats) earlier ON earlier.season < later.season
    GROUP BY later.season
),
priors AS (
    SELECT b.season, p.web_name, w.player_id AS prior_player_id, w.points_per_game AS prior_ppg,
           count(*) OVER (PARTITION BY b.season, p.web_name) AS namesakes
    FROM weekly w JOIN players p USING (season, player_id) JOIN season_before b ON b.prior_season = w.season
    WHERE w.gw = 38
    QUALIFY row_number() OVER (PARTITION BY b.season, p.web_name ORDER BY w.player_id) = 1
),
pool AS (
    SELECT season, player_id, gw AS last_gw, web_name, position, team_code, team_id, now_cost,
           round(now_cost * 10)::BIGINT AS price, ep_next AS xp
    FROM latest JOIN listed USING (season, player_id)
    WHERE now_cost IS NOT NULL AND ep_next IS NOT NULL
)"""

MANAGER_CTES = f"""{PLAYER_CTES},
stored_picks AS (
    SELECT manager_id, season, pick.element AS player_id, pick.slot, pick.is_captain, pick.is_vice_captain
    FROM (SELECT manager_id, season, unnest(picks) AS pick FROM managers)
),
owned AS (SELECT DISTINCT manager_id, season, player_id FROM stored_picks WHERE player_id IS NOT NULL),
full_squads AS (
    FROM stored_picks JOIN pool USING (season, player_id)
    WHERE manager_id IN (SELECT manager_id FROM managers WHERE len(picks) = 15)
    QUALIFY count(DISTINCT player_id) OVER (PARTITION BY manager_id) = 15
)"""


def json_integer(document: str, path: str, data_type: str = "INT") -> str:
    """Return a SQL expression that extracts the integer at a JSON path, or null if the value is not an integer."""
    return (
        f"CASE WHEN json_type({document}, '{path}') IN ('BIGINT', 'UBIGINT') "
        f"THEN try_cast(json_extract({document}, '{path}') AS {data_type}) END"
    )


RESPONSE_CTES = f"""
documents AS (
    SELECT *, {json_integer("doc", "$.transfers.limit")} AS free_transfers,
           {json_integer("doc", "$.transfers.bank")} AS bank_tenths
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS doc FROM squad_responses)
),
document_picks AS (
    SELECT response_id, {json_integer("pick", "$.element", "BIGINT")} AS player_id,
           {json_integer("pick", "$.slot")} AS slot,
           coalesce(json_extract(pick, '$.is_captain')::VARCHAR = 'true', false) AS is_captain, place
    FROM (
        SELECT response_id, unnest(picks) AS pick, generate_subscripts(picks, 1) AS place
        FROM (SELECT response_id, json_extract(doc, '$.picks[*]') AS picks FROM documents WHERE http_status = 200)
    )
),
usable AS (
    FROM documents JOIN (
        SELECT response_id, list(player_id ORDER BY place) AS elements FROM document_picks
        GROUP BY response_id HAVING count(*) = 15 AND count(DISTINCT player_id) = 15
    ) USING (response_id)
),
fielded AS (
    FROM usable QUALIFY row_number() OVER (PARTITION BY manager_id, season, gw ORDER BY response_id DESC) = 1
)"""


def best_elevens_cte(squads: str, key: str) -> str:
    """Build the ``elevens`` CTE: each squad's starters in the best of the eight formations, ranked by ``place``."""
    return f"""
by_position AS (
    SELECT *, row_number() OVER (PARTITION BY {key}, position ORDER BY xp DESC, player_id) AS depth
    FROM {squads} WHERE {key} IN (SELECT {key} FROM {squads} GROUP BY {key} HAVING {MEETS_QUOTAS})
),
formed AS (
    FROM (
        SELECT *, unnest(['1343', '1352', '1433', '1442', '1451', '1523', '1532', '1541']) AS formation
        FROM by_position
    )
    WHERE depth <= formation[list_position(['Goalkeeper', 'Defender', 'Midfielder', 'Forward'], position)]::INT
),
best_formation AS (
    SELECT {key}, formation FROM formed GROUP BY {key}, formation
    QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY round(sum(xp), 9) DESC, sum(player_id)) = 1
),
elevens AS (
    SELECT {key}, player_id, xp, row_number() OVER (PARTITION BY {key} ORDER BY xp DESC, player_id) AS place
    FROM formed JOIN best_formation USING ({key}, formation)
)"""
