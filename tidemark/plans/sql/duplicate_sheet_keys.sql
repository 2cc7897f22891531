-- Keys held by two or more sheet rows, with how many of those rows differ.
SELECT sheet_key, sum(n) AS sheet_rows, count(*) AS distinct_rows
FROM (
  SELECT regexp_replace(conversation_id, '^\s+|\s+$', '', 'g') AS sheet_key,
         conversation_link, ticket_link, call_id, routed_department, actual_skill, expected_skill,
         is_match, abandoned, chat_created_ts_est, chat_created_ts, is_deflected, conversation_id,
         count(*) AS n
  FROM audit_sheet
  WHERE regexp_replace(conversation_id, '^\s+|\s+$', '', 'g') <> ''
  GROUP BY ALL
)
GROUP BY sheet_key
HAVING sum(n) >= 2
