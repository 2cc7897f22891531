-- Eight data-quality counts over the voice sources, one row per table and check.
SELECT 'support_conversation' AS table_name, 'repeated_rows' AS check_name,
       (SELECT count(*) FROM support_conversation)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM support_conversation)) AS issues
UNION ALL
SELECT 'support_conversation', 'invalid_metadata', count(*) FROM support_conversation
WHERE metadata IS NOT NULL AND NOT coalesce(CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' END, false)
UNION ALL
SELECT 'support_conversation', 'missing_from', count(*) FROM support_conversation
WHERE CASE WHEN CASE WHEN json_valid(metadata) THEN json_type(metadata) = 'OBJECT' END
           THEN coalesce(json_type(metadata, '$.From'), 'NULL') = 'NULL' ELSE false END
UNION ALL
SELECT 'call_log', 'repeated_rows',
       (SELECT count(*) FROM call_log) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_log))
UNION ALL
SELECT 'call_log', 'null_caller', count(*) FROM call_log WHERE caller_number IS NULL
UNION ALL
SELECT 'call_segment', 'repeated_rows',
       (SELECT count(*) FROM call_segment) - (SELECT count(*) FROM (SELECT DISTINCT * FROM call_segment))
UNION ALL
SELECT 'call_segment', 'orphan_segments', count(*) FROM call_segment s
WHERE NOT EXISTS (SELECT 1 FROM call_log l WHERE l.call_id = s.call_id)
UNION ALL
SELECT 'skill_map', 'repeated_departments', count(*) FROM (
    SELECT department FROM skill_map GROUP BY department HAVING count(*) > 1)
