-- Notices per stored action type and their share of all stored notices, in percent
-- rounded half up to one decimal (integer arithmetic, so no float rounding).
WITH notices AS (
    SELECT CAST(n AS JSON) ->> 'action_type' AS action_type
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) AS t(n)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), counts AS (
    SELECT action_type, count(*) AS notices FROM notices GROUP BY action_type
)
SELECT action_type, notices,
       ((2000 * notices + sum(notices) OVER ()) // (2 * sum(notices) OVER ())) / 10.0 AS pct
FROM counts
