-- 'company (ticker) - action_type' for the first three stored notices of each valid envelope.
SELECT envelope_id, CAST(t.pos - 1 AS INTEGER) AS pos,
       coalesce(t.n ->> 'company', '') || ' (' || coalesce(t.n ->> 'ticker', '') || ') - '
           || coalesce(t.n ->> 'action_type', '') AS preview
FROM envelopes,
     unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) WITH ORDINALITY AS t(n, pos)
WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END AND t.pos <= 3
