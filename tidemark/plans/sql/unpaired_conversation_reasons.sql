-- Voice conversations since the cut-off with no same-day transferred call from their number,
-- and why: no number, calls from the number only on other dates, or no call at all.
WITH fqs AS (
  SELECT l.call_id, l.caller_number, l.call_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY segment_ts, segment_id) AS rn
    FROM call_segment
    WHERE segment_ts >= TIMESTAMP '2025-09-11 00:00:00' AND queue_wait_time > 0
  ) s
  JOIN (SELECT DISTINCT call_id, caller_number, call_ts, abandoned
        FROM call_log WHERE call_type = '3rd party transfer') l USING (call_id)
  WHERE s.rn = 1
), conv AS (
  SELECT DISTINCT conversation_id, created_at,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.From') END END AS from_number
  FROM support_conversation
  WHERE flow_type = 'VOICE' AND created_at >= TIMESTAMP '2025-09-11 00:00:00'
), unpaired AS (
  SELECT * FROM conv c
  WHERE NOT EXISTS (SELECT 1 FROM fqs f WHERE f.caller_number = c.from_number
                                          AND CAST(f.call_ts AS DATE) = CAST(c.created_at AS DATE))
)
SELECT u.conversation_id, u.from_number,
       CASE WHEN u.from_number IS NULL THEN 'no_number'
            WHEN count(f.call_id) > 0 THEN 'other_day_only' ELSE 'no_call' END AS reason,
       count(f.call_id) AS other_day_calls
FROM unpaired u
LEFT JOIN fqs f ON f.caller_number = u.from_number
               AND CAST(f.call_ts AS DATE) <> CAST(u.created_at AS DATE)
GROUP BY u.conversation_id, u.from_number
