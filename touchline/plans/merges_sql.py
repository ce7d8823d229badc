"""DuckDB SQL equivalent of the managers table upsert."""

from touchline.plans.shared_sql import RESPONSE_CTES

MERGE_SQUAD_UPDATES = f"""
WITH {RESPONSE_CTES},
versions AS (
    SELECT manager_id, 'kept' AS action, season, [pick.element FOR pick IN picks] AS elements,
           transfers."limit" AS free_transfers, transfers.bank / 10 AS bank, NULL::BIGINT AS response_id, fetched_at
    FROM managers
    UNION ALL
    SELECT manager_id, if(manager_id IN (SELECT manager_id FROM managers), 'updated', 'inserted'), season, elements,
           free_transfers, bank_tenths / 10, response_id, fetched_at
    FROM usable WHERE bank_tenths IS NOT NULL
)
SELECT * EXCLUDE (fetched_at) FROM versions
QUALIFY row_number() OVER (PARTITION BY manager_id ORDER BY fetched_at DESC, response_id DESC NULLS FIRST) = 1
"""
