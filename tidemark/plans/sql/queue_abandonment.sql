-- Transfers and abandonments per first queue reached.
WITH fqs AS (
  SELECT s.called_party AS actual_skill, l.abandoned
  FROM (
    SELECT *, row_number() OVER (PARTITION BY call_id ORDER BY segment_ts, segment_id) AS rn
    FROM call_segment
    WHERE segment_ts >= TIMESTAMP '2025-09-11 00:00:00' AND queue_wait_time > 0
  ) s
  JOIN (SELECT DISTINCT call_id, abandoned FROM call_log WHERE call_type = '3rd party transfer') l USING (call_id)
  WHERE s.rn = 1
)
SELECT actual_skill, count(*) AS transfers, count(*) FILTER (WHERE abandoned = 1) AS abandoned,
       count(*) FILTER (WHERE abandoned IS NULL) AS unknown,
       count(*) FILTER (WHERE abandoned = 1) / count(*) AS abandon_rate
FROM fqs GROUP BY actual_skill
