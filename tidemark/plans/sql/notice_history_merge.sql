-- History of distinct notices: one row per six-field identity (NULL equals NULL through
-- GROUP BY), first and last scrape time of the valid envelopes holding it, and how many
-- distinct envelopes hold it. Envelopes without a readable scrape time are skipped.
WITH seen AS (
    SELECT envelope_id, TRY_CAST(body ->> '$.metadata.scraped_at' AS TIMESTAMP) AS seen_at,
           CAST(json_extract(body, '$.corporate_actions') AS JSON[]) AS items
    FROM envelopes
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), notices AS (
    SELECT envelope_id, seen_at,
           t.n ->> 'date' AS date, t.n ->> 'company' AS company, t.n ->> 'ticker' AS ticker,
           t.n ->> 'action_type' AS action_type, t.n ->> 'ratio' AS ratio,
           t.n ->> 'action_details' AS action_details
    FROM seen, unnest(items) AS t(n)
    WHERE seen_at IS NOT NULL
)
SELECT date, company, ticker, action_type, ratio, action_details,
       min(seen_at) AS first_seen, max(seen_at) AS last_seen,
       count(DISTINCT envelope_id) AS files
FROM notices
GROUP BY date, company, ticker, action_type, ratio, action_details
