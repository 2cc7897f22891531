-- The ten ratio strings with the most stored notices, exactly as stored (NULL and '' left
-- out), ties broken by the smaller value.
WITH notices AS (
    SELECT CAST(n AS JSON) ->> 'ratio' AS ratio
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) AS t(n)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), counts AS (
    SELECT ratio, count(*) AS notices FROM notices
    WHERE ratio IS NOT NULL AND ratio <> '' GROUP BY ratio
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY notices DESC, ratio) AS INTEGER) AS place, ratio, notices
    FROM counts
)
SELECT place, ratio, notices FROM ranked WHERE place <= 10
