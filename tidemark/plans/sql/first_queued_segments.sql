-- Each transferred call with its earliest queued segment since the audit cut-off.
SELECT s.call_id, s.segment_id, s.called_party AS actual_skill, s.segment_ts,
       l.caller_number, l.call_ts, l.abandoned
FROM (
  SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY segment_ts, segment_id) AS rn
  FROM call_segment
  WHERE segment_ts >= TIMESTAMP '2025-09-11 00:00:00' AND queue_wait_time > 0
) s
JOIN (
  SELECT DISTINCT call_id, caller_number, call_ts, abandoned
  FROM call_log WHERE call_type = '3rd party transfer'
) l USING (call_id)
WHERE s.rn = 1
