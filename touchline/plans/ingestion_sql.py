"""DuckDB SQL equivalent of squad response ingestion. The CSV loads are tested against Python's CSV reader."""

from touchline.plans.shared_sql import RESPONSE_CTES

INGEST_SQUAD_RESPONSES = f"""
WITH {RESPONSE_CTES}
SELECT response_id, manager_id, season, gw,
       CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN u.elements IS NULL THEN 'bad_picks'
            WHEN bank_tenths IS NULL THEN 'bad_transfers'
            WHEN d.free_transfers IS NULL AND json_type(doc, '$.transfers.limit') <> 'NULL' THEN 'bad_transfers'
            ELSE 'ok' END AS outcome,
       if(outcome = 'ok', u.elements, NULL) AS elements, if(outcome = 'ok', d.free_transfers, NULL) AS free_transfers,
       if(outcome = 'ok', bank_tenths / 10, NULL) AS bank
FROM documents d LEFT JOIN (SELECT response_id, elements FROM usable) u USING (response_id)
"""
