"""DuckDB SQL for the storage layout jobs."""

from touchline.plans.training_sql import BUILD_TRAINING_TABLE

BUCKET_STATISTICS = """
SELECT season, gw, count(DISTINCT id) AS stored, count(*) - count(DISTINCT id) AS superseded
FROM playerstats GROUP BY season, gw
"""

TRAINING_TABLE_FROM_BUCKETS = BUILD_TRAINING_TABLE
