-- Per expected skill and queue path of the paired calls (all queued legs since the cut-off,
-- in time order): conversations, calls, first-queue hits and hits at any leg.
WITH detail AS (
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
  SELECT conversation_id, created_at, undeflected, user_id, destination,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.From') END END AS from_number,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.ticket_id') END END AS ticket_id,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.department_name') END END AS department_name
  FROM (SELECT DISTINCT * FROM support_conversation)
  WHERE flow_type = 'VOICE' AND created_at >= TIMESTAMP '2025-09-11 00:00:00'
), ranked AS (
  SELECT c.*, f.call_id, f.call_ts, f.actual_skill, f.abandoned,
         row_number() OVER (PARTITION BY c.conversation_id
                            ORDER BY abs((epoch_us(c.created_at) // 1000) - (epoch_us(f.call_ts) // 1000)) NULLS LAST,
                                     f.call_ts, f.call_id) AS rn
  FROM conv c
  LEFT JOIN fqs f ON c.from_number = f.caller_number AND CAST(c.created_at AS DATE) = CAST(f.call_ts AS DATE)
)
SELECT r.conversation_id, r.call_id, r.ticket_id, r.call_ts AS call_created_ts,
       strftime((r.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%Y-%m-%d %-I:%M ')
         || lower(strftime((r.created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%p')) AS chat_created_ts_est,
       r.created_at AS chat_created_ts, r.user_id, r.destination,
       r.department_name AS routed_department, r.actual_skill, m.department, m.expected_skill,
       CAST(CASE WHEN r.undeflected THEN 0 ELSE 1 END AS INTEGER) AS is_deflected,
       r.abandoned,
       CAST(CASE WHEN r.actual_skill = m.expected_skill OR r.department_name IS NULL THEN 1 ELSE 0 END AS INTEGER) AS is_match
FROM ranked r
LEFT JOIN (SELECT DISTINCT department, expected_skill FROM skill_map) m ON m.department = r.department_name
WHERE r.rn = 1
), legs AS (
  SELECT DISTINCT call_id, segment_id, called_party, segment_ts, queue_wait_time
  FROM call_segment
  WHERE segment_ts >= TIMESTAMP '2025-09-11 00:00:00' AND queue_wait_time > 0
), paths AS (
  SELECT call_id,
         list(coalesce(called_party, '(none)') ORDER BY segment_ts, segment_id, coalesce(called_party, '(none)')) AS queues,
         count(*) AS legs
  FROM legs GROUP BY call_id
), per_call AS (
  SELECT call_id, expected_skill, actual_skill, count(*) AS n
  FROM detail WHERE call_id IS NOT NULL GROUP BY ALL
)
SELECT c.expected_skill, array_to_string(p.queues, ' > ') AS queue_path, p.legs,
       sum(n) AS conversations, count(*) AS calls,
       sum(CASE WHEN c.actual_skill = c.expected_skill THEN n ELSE 0 END) AS first_queue_hits,
       sum(CASE WHEN coalesce(list_contains(p.queues, c.expected_skill), false) THEN n ELSE 0 END) AS reached_expected
FROM per_call c JOIN paths p USING (call_id)
GROUP BY ALL
