"""DuckDB SQL equivalent of the feature drift job."""

from touchline.operators.model import FEATURES
from touchline.plans.features_sql import SCORING_FEATURES
from touchline.plans.shared_sql import PLAYER_CTES

_UNPIVOTED_FEATURES = f"""unnest({list(FEATURES)}) AS feature,
    unnest([{", ".join(f"round({name}::DOUBLE, 6)" for name in FEATURES)}]) AS value"""

FEATURE_DRIFT = f"""
WITH to_score AS (SELECT season, {_UNPIVOTED_FEATURES} FROM ({SCORING_FEATURES})),
learnt AS (SELECT {_UNPIVOTED_FEATURES} FROM (WITH {PLAYER_CTES} FROM examples)),
both_sides AS (
    SELECT season, feature, value, false AS is_example FROM to_score
    UNION ALL SELECT season, feature, value, true FROM learnt, (SELECT DISTINCT season FROM to_score)
),
placed AS (
    SELECT *,
           count(value) FILTER (is_example) OVER up_to / nullif(count(value) FILTER (is_example) OVER whole, 0)
           - count(value) FILTER (NOT is_example) OVER up_to
           / nullif(count(value) FILTER (NOT is_example) OVER whole, 0) AS gap,
           value < min(value) FILTER (is_example) OVER whole
           OR value > max(value) FILTER (is_example) OVER whole AS outside
    FROM both_sides
    WINDOW whole AS (PARTITION BY season, feature), up_to AS (PARTITION BY season, feature ORDER BY value)
)
SELECT season, feature, count(*) FILTER (is_example) AS examples, count(*) FILTER (NOT is_example) AS scored,
       count(*) - count(value) AS missing, count(*) FILTER (outside) AS out_of_range,
       avg(value) FILTER (is_example) AS example_mean, avg(value) FILTER (NOT is_example) AS scored_mean,
       max(abs(gap)) AS distance
FROM placed GROUP BY season, feature
"""
