"""DuckDB SQL for the model diagnostics that do not require a fitted model."""

from touchline.operators.model import FEATURES, TreeSettings
from touchline.operators.quantiles import QUANTILES_PER_BIN
from touchline.plans.shared_sql import PLAYER_CTES, finite_or_null

_CORRELATIONS = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS feature, count(*) AS examples, count(next_points) AS pairs,
       {finite_or_null(f"corr({name}, event_points)")} AS corr_same_week,
       {finite_or_null(f"corr({name}, next_points)")} AS corr_next_week
FROM followed""" for name in FEATURES
)

FEATURE_CORRELATIONS = f"""
WITH {PLAYER_CTES},
followed AS (
    SELECT e.*, n.event_points AS next_points
    FROM examples e LEFT JOIN examples n ON n.season = e.season AND n.player_id = e.player_id AND n.gw = e.gw + 1
)
{_CORRELATIONS}
"""

_UNPIVOTED_FEATURES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS feature, {name}::DOUBLE AS value, event_points FROM examples"
    for name in FEATURES
)
_BINS = TreeSettings.bins
_PARTS = TreeSettings.bins * QUANTILES_PER_BIN

FEATURE_BINS = f"""
WITH RECURSIVE {PLAYER_CTES},
counted AS (SELECT feature, value, count(*) AS ties, sum(event_points) AS points FROM ({_UNPIVOTED_FEATURES}) GROUP BY ALL),
placed AS MATERIALIZED (
    SELECT *, (sum(ties) OVER (PARTITION BY feature ORDER BY value))::BIGINT AS upto,
           (sum(ties) OVER (PARTITION BY feature))::BIGINT AS total
    FROM counted
),
candidates AS MATERIALIZED (
    SELECT feature, total, unnest([upto - ties, upto]) AS below
    FROM placed WHERE upto * {_PARTS} // total > (upto - ties) * {_PARTS} // total
),
borders(feature, binned, bin) AS (
    SELECT DISTINCT feature, 0::BIGINT, 1 FROM placed
    UNION ALL
    SELECT feature, min(below), min(bin) + 1 FROM borders JOIN candidates USING (feature)
    WHERE (below - binned) * {_BINS} >= total AND (total - below) * 2 * {_BINS} >= total GROUP BY feature
)
SELECT p.feature, bin, min(value) AS lowest, max(value) AS highest, sum(ties)::BIGINT AS examples,
       sum(points) / sum(ties) AS mean_points, bool_or(2 * upto >= total AND 2 * (upto - ties) < total) AS holds_median
FROM placed p ASOF JOIN borders b ON p.feature = b.feature AND p.upto > b.binned GROUP BY p.feature, bin
"""
