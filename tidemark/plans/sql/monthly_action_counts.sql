-- Stored notices per calendar month of their date and action type; a date that is not a
-- real yyyy-MM-dd day counts under a NULL month.
WITH notices AS (
    SELECT CAST(n AS JSON) ->> 'date' AS d, CAST(n AS JSON) ->> 'action_type' AS action_type
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) AS t(n)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT CASE WHEN regexp_full_match(d, '\d{4}-\d{2}-\d{2}')
            THEN date_trunc('month', try_strptime(d, '%Y-%m-%d'))::DATE END AS notice_month,
       action_type, count(*) AS notices
FROM notices
GROUP BY ALL
