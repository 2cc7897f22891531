-- For each moment at which a wait begins, all waits of the queue in progress; the day's first greatest number.
WITH waits AS (
    SELECT DISTINCT segment_id, called_party, segment_ts,
           segment_ts + to_microseconds(queue_wait_time * 1000) AS end_ts
    FROM call_segment
    WHERE queue_wait_time > 0
), moments AS (
    SELECT called_party, segment_ts, count(*) AS begun FROM waits GROUP BY ALL
), counted AS (
    SELECT m.called_party, m.segment_ts, any_value(m.begun) AS begun, count(*) AS waiting
    FROM moments m
    JOIN waits w ON w.called_party IS NOT DISTINCT FROM m.called_party
                AND w.segment_ts <= m.segment_ts AND w.end_ts > m.segment_ts
    GROUP BY m.called_party, m.segment_ts
)
SELECT called_party, CAST(segment_ts AS DATE) AS wait_day, CAST(sum(begun) AS BIGINT) AS waits,
       max(waiting) AS peak_waiting, list(segment_ts ORDER BY waiting DESC, segment_ts)[1] AS peak_at
FROM counted
GROUP BY ALL
