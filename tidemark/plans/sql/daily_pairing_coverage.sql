-- Per day: transferred calls, voice conversations, how many paired, distinct paired calls,
-- the share of transfers that were paired and whether a day had transfers but no pairing.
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
), ranked AS (
  SELECT c.conversation_id, c.created_at, f.call_id,
         row_number() OVER (PARTITION BY c.conversation_id
                            ORDER BY abs(epoch_us(c.created_at) // 1000 - epoch_us(f.call_ts) // 1000) NULLS LAST,
                                     f.call_ts, f.call_id) AS rn
  FROM conv c
  LEFT JOIN fqs f ON c.from_number = f.caller_number AND CAST(c.created_at AS DATE) = CAST(f.call_ts AS DATE)
), paired AS (
  SELECT CAST(created_at AS DATE) AS day, count(*) AS conversations,
         count(call_id) AS paired_conversations, count(DISTINCT call_id) AS paired_calls
  FROM ranked WHERE rn = 1 GROUP BY ALL
), calls AS (
  SELECT CAST(call_ts AS DATE) AS day, count(*) AS transfers FROM fqs GROUP BY ALL
)
SELECT coalesce(c.day, p.day) AS day, coalesce(transfers, 0) AS transfers,
       coalesce(conversations, 0) AS conversations,
       coalesce(paired_conversations, 0) AS paired_conversations,
       coalesce(paired_calls, 0) AS paired_calls,
       CASE WHEN coalesce(transfers, 0) > 0 THEN coalesce(paired_calls, 0) / transfers END AS call_coverage,
       coalesce(transfers, 0) > 0 AND coalesce(paired_calls, 0) = 0 AS gap
FROM calls c FULL OUTER JOIN paired p ON c.day = p.day
