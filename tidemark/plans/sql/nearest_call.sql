-- Brute-force pairing: every same-number same-day candidate, ranked by distance.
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
  SELECT conversation_id, created_at,
         CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.From') END END AS from_number
  FROM (SELECT DISTINCT * FROM support_conversation)
  WHERE flow_type = 'VOICE' AND created_at >= TIMESTAMP '2025-09-11 00:00:00'
), ranked AS (
  SELECT c.conversation_id, c.from_number, c.created_at, f.call_id, f.call_ts,
         abs((epoch_us(c.created_at) // 1000) - (epoch_us(f.call_ts) // 1000)) AS distance_ms,
         row_number() OVER (PARTITION BY c.conversation_id
                            ORDER BY abs((epoch_us(c.created_at) // 1000) - (epoch_us(f.call_ts) // 1000)) NULLS LAST,
                                     f.call_ts, f.call_id) AS rn
  FROM conv c
  LEFT JOIN fqs f ON c.from_number = f.caller_number AND CAST(c.created_at AS DATE) = CAST(f.call_ts AS DATE)
)
SELECT conversation_id, from_number, created_at, call_id, call_ts, distance_ms
FROM ranked WHERE rn = 1
