-- Distinct audit keys the destination sheet does not hold yet.
WITH audit AS (
WITH fqs AS (
  SELECT s.call_id, s.called_party AS actual_skill, l.caller_number, l.call_ts, l.abandoned
  FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY segment_ts, segment_id) AS rn
    FROM call_segment
    WHERE segment_ts >= TIMESTAMP '2025-09-11 00:00:00' AND queue_wait_time > 0
  ) s
  JOIN (SELECT DISTINCT call_id, caller_number, call_ts, abandoned
        FROM call_log WHERE call_type = '3rd party transfer') l USING (call_id)
  WHERE s.rn = 1
), conv AS (
  SELECT conversation_id, created_at, undeflected,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.From') END END AS from_number,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.ticket_id') END END AS ticket_id,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.department_name') END END AS department_name
  FROM (SELECT DISTINCT * FROM support_conversation)
  WHERE flow_type = 'VOICE' AND created_at >= TIMESTAMP '2025-09-11 00:00:00'
), ranked AS (
  SELECT c.*, f.call_id, f.actual_skill, f.abandoned,
         row_number() OVER (PARTITION BY c.conversation_id
                            ORDER BY abs((epoch_us(c.created_at) // 1000) - (epoch_us(f.call_ts) // 1000)) NULLS LAST,
                                     f.call_ts, f.call_id) AS rn
  FROM conv c
  LEFT JOIN fqs f ON c.from_number = f.caller_number AND CAST(c.created_at AS DATE) = CAST(f.call_ts AS DATE)
)
SELECT 'https://support.example.com/admin/conversations#' || r.conversation_id AS conversation_link,
       'https://helpdesk.example.com/agent/tickets/' || r.ticket_id AS ticket_link,
       r.call_id,
       r.department_name AS routed_department,
       r.actual_skill,
       m.expected_skill,
       CAST(CASE WHEN r.actual_skill = m.expected_skill OR r.department_name IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_match,
       CASE WHEN r.abandoned = 1 THEN 'Yes' ELSE 'No' END AS abandoned,
       strftime((r.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%Y-%m-%d %-I:%M ')
         || lower(strftime((r.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%p')) AS chat_created_ts_est,
       r.created_at AS chat_created_ts,
       CAST(CASE WHEN r.undeflected THEN 0 ELSE 1 END AS INTEGER) AS is_deflected,
       r.conversation_id
FROM ranked r
LEFT JOIN (SELECT DISTINCT department, expected_skill FROM skill_map) m ON m.department = r.department_name
WHERE r.rn = 1
)
SELECT DISTINCT a.conversation_id
FROM audit a
WHERE a.conversation_id IS NOT NULL AND trim(a.conversation_id) <> ''
  AND a.conversation_id NOT IN (
    SELECT regexp_replace(conversation_id, '^\s+|\s+$', '', 'g') FROM audit_sheet
    WHERE conversation_id IS NOT NULL)
