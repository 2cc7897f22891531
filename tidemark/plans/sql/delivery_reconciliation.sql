-- Where each conversation key is found: fresh audit, destination sheet, ledger and printed results.
WITH found AS (
    SELECT conversation_id AS k, 'audit' AS place, NULL AS run_id FROM {{routing_audit}}
    UNION ALL SELECT conversation_id, 'sheet', NULL FROM audit_sheet
    UNION ALL SELECT processed_key, 'ledger', run_id FROM key_ledger
    UNION ALL SELECT conversation_id, 'dump', NULL FROM {{result_dump_rows}}
), counted AS (
    SELECT trim(k, E' \t\n\r') AS conversation_id, count(*) FILTER (place = 'audit') AS audit_rows,
           count(*) FILTER (place = 'sheet') AS sheet_rows, count(DISTINCT run_id) AS ledger_runs,
           count(*) FILTER (place = 'dump') AS dump_rows
    FROM found
    GROUP BY ALL
)
SELECT *, CASE WHEN ledger_runs > 0 AND sheet_rows > 0 THEN 'delivered' WHEN ledger_runs > 0 THEN 'lost'
               WHEN sheet_rows > 0 THEN 'unrecorded' WHEN audit_rows > 0 THEN 'pending' ELSE 'dump_only' END AS state
FROM counted
WHERE conversation_id <> ''
