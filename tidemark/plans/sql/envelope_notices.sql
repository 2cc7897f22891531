-- One row per element of every valid envelope's notice list, fields as stored.
SELECT envelope_id, CAST(t.pos - 1 AS INTEGER) AS pos,
       t.n ->> 'date' AS date, t.n ->> 'company' AS company, t.n ->> 'ticker' AS ticker,
       t.n ->> 'action_type' AS action_type, t.n ->> 'ratio' AS ratio,
       t.n ->> 'action_details' AS action_details,
       body ->> '$.metadata.status' AS status,
       body ->> '$.metadata.scraper_version' AS scraper_version
FROM envelopes,
     unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) WITH ORDINALITY AS t(n, pos)
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
