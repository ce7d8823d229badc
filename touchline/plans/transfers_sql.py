"""DuckDB SQL for resolving manager preferences. Transfer plans are tested against exhaustive search instead."""

from touchline.plans.shared_sql import MANAGER_CTES


def _sorted_distinct_sql(column: str, condition: str) -> str:
    return f"list_sort(coalesce(list(DISTINCT {column}) FILTER ({column} IS NOT NULL AND {condition}), []))"


RESOLVE_PREFERENCES = f"""
WITH {MANAGER_CTES},
wishes AS (
    SELECT manager_id, season, kind, w.web_name,
           coalesce(
               w.player_id, (SELECT min(p.player_id) FROM pool p WHERE p.season = m.season AND p.web_name = w.web_name)
           ) AS player_id
    FROM manager_prefs w JOIN managers m USING (manager_id) WHERE kind IN ('keep', 'sell', 'consider')
),
judged AS (
    SELECT manager_id, player_id, wishes.web_name,
           CASE WHEN kind <> 'consider' AND owned.player_id IS NOT NULL THEN kind
                WHEN kind = 'consider' AND owned.player_id IS NULL AND pool.player_id IS NOT NULL THEN kind
                ELSE 'none' END AS effect
    FROM wishes LEFT JOIN owned USING (manager_id, season, player_id) LEFT JOIN pool USING (season, player_id)
),
resolved AS (
    SELECT manager_id, {_sorted_distinct_sql("player_id", "effect = 'keep'")} AS keep_ids,
           {_sorted_distinct_sql("player_id", "effect = 'sell'")} AS sell_ids,
           {_sorted_distinct_sql("player_id", "effect = 'consider'")} AS consider_ids,
           {_sorted_distinct_sql("player_id", "effect = 'none'")} AS ignored_ids,
           {_sorted_distinct_sql("web_name", "player_id IS NULL")} AS unknown_names
    FROM judged GROUP BY manager_id
)
SELECT *, list_has_any(keep_ids, sell_ids) AS conflict FROM resolved
"""
