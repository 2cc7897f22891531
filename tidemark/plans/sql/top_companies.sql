-- The ten companies with the most stored notices, exactly as stored (NULL and '' left
-- out), ties broken by the smaller value.
WITH notices AS (
    SELECT CAST(n AS JSON) ->> 'company' AS company
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) AS t(n)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), counts AS (
    SELECT company, count(*) AS notices FROM notices
    WHERE company IS NOT NULL AND company <> '' GROUP BY company
), ranked AS (
    SELECT CAST(row_number() OVER (ORDER BY notices DESC, company) AS INTEGER) AS place, company, notices
    FROM counts
)
SELECT place, company, notices FROM ranked WHERE place <= 10
