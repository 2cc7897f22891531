-- Every way to divide a department's audited conversations by day, and the one that two match rates fit best.
WITH conversations AS (
    SELECT conversation_id, routed_department, CAST(min(chat_created_ts) AS DATE) AS d, max(is_match) AS matched
    FROM {{routing_audit}}
    WHERE call_id IS NOT NULL AND routed_department IS NOT NULL
    GROUP BY conversation_id, routed_department
), splits AS (
    SELECT s.routed_department, s.d AS change_day,
           count(*) FILTER (c.d < s.d) AS n0, coalesce(sum(c.matched) FILTER (c.d < s.d), 0) AS m0,
           count(*) FILTER (c.d >= s.d) AS n1, sum(c.matched) FILTER (c.d >= s.d) AS m1
    FROM (SELECT DISTINCT routed_department, d FROM conversations) s
    JOIN conversations c USING (routed_department)
    GROUP BY s.routed_department, s.d
    HAVING n0 > 0
), gains AS (
    SELECT *,
           CASE WHEN m0 > 0 THEN m0 * ln(m0 / n0) ELSE 0 END + CASE WHEN m0 < n0 THEN (n0 - m0) * ln((n0 - m0) / n0) ELSE 0 END
           + CASE WHEN m1 > 0 THEN m1 * ln(m1 / n1) ELSE 0 END + CASE WHEN m1 < n1 THEN (n1 - m1) * ln((n1 - m1) / n1) ELSE 0 END
           - CASE WHEN m0 + m1 > 0 THEN (m0 + m1) * ln((m0 + m1) / (n0 + n1)) ELSE 0 END
           - CASE WHEN m0 + m1 < n0 + n1 THEN (n0 + n1 - m0 - m1) * ln((n0 + n1 - m0 - m1) / (n0 + n1)) ELSE 0 END AS gain
    FROM splits
)
SELECT routed_department, change_day, gain, n0 AS conversations_before, n1 AS conversations_from,
       m0 / n0 AS rate_before, m1 / n1 AS rate_from
FROM gains g
WHERE gain > (SELECT max(gain) FROM gains a WHERE a.routed_department = g.routed_department) - 1e-9
  AND (SELECT max(gain) FROM gains a WHERE a.routed_department = g.routed_department) >= 1e-9
QUALIFY row_number() OVER (PARTITION BY routed_department ORDER BY change_day) = 1
