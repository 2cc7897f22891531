-- New shares per old share of each ticker's splits and consolidations, by day and accumulated backwards.
WITH notices AS (
    SELECT t.n ->> 'ticker' AS ticker, t.n ->> 'date' AS date, lower(t.n ->> 'ratio') AS ratio
    FROM (SELECT CAST(json_extract(body, '$.corporate_actions') AS JSON[]) AS items
          FROM envelopes
          WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END) e, unnest(e.items) AS t(n)
    WHERE t.n ->> 'action_type' IN ('Stock Split', 'Consolidation')
), numbers AS (
    SELECT ticker, TRY_CAST(date AS DATE) AS event_date,
           regexp_extract(ratio, '^\s*([\d.]+)\s*(for|-for-|to|:)\s*([\d.]+)\s*$', ['new', 'sep', 'old']) AS r
    FROM notices
    WHERE ticker <> '' AND regexp_full_match(date, '\d{4}-\d{2}-\d{2}')
), events AS (
    SELECT DISTINCT ticker, event_date, TRY_CAST(r.new AS DOUBLE) / TRY_CAST(r.old AS DOUBLE) AS factor
    FROM numbers
    WHERE event_date IS NOT NULL AND TRY_CAST(r.new AS DOUBLE) > 0 AND TRY_CAST(r.old AS DOUBLE) > 0
), days AS (
    SELECT ticker, event_date, count(*) AS events, product(factor) AS day_factor
    FROM events
    GROUP BY ticker, event_date
)
SELECT *, product(day_factor) OVER (PARTITION BY ticker ORDER BY event_date DESC) AS cumulative_factor
FROM days
