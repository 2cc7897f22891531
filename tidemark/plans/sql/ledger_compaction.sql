-- One row per trimmed processed key: first and last processing time and distinct runs.
SELECT regexp_replace(processed_key, '^\s+|\s+$', '', 'g') AS processed_key,
       min(processed_at) AS first_processed, max(processed_at) AS last_processed,
       count(DISTINCT run_id) AS runs
FROM key_ledger
WHERE regexp_replace(processed_key, '^\s+|\s+$', '', 'g') <> ''
GROUP BY 1
