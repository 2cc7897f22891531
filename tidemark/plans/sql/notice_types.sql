-- Corporate-action type of every notice sentence: the first of eleven word-bounded patterns
-- that matches the lower-cased text (whitespace runs collapsed), else Other.
WITH items AS (
    SELECT envelope_id, CAST(x.pos - 1 AS INTEGER) AS pos,
           lower(trim(regexp_replace(x.n ->> 'action_details', '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'))) AS t
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) WITH ORDINALITY AS x(n, pos)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT envelope_id, pos,
       CASE WHEN t IS NULL THEN NULL
            WHEN regexp_matches(t, '\bconsolidation\b') THEN 'Consolidation'
            WHEN regexp_matches(t, '\b(stock|forward)\s+split\b') THEN 'Stock Split'
            WHEN regexp_matches(t, '\bmerger\b') THEN 'Merger'
            WHEN regexp_matches(t, '\bspin-?off\b') THEN 'Spinoff'
            WHEN regexp_matches(t, '\bdividend\b') THEN 'Dividend'
            WHEN regexp_matches(t, '\bacquisition\b') THEN 'Acquisition'
            WHEN regexp_matches(t, '\bliquidation\b') THEN 'Liquidation'
            WHEN regexp_matches(t, '\brights\s+distribution\b') THEN 'Rights Distribution'
            WHEN regexp_matches(t, '\breorganization\b') THEN 'Reorganization'
            WHEN regexp_matches(t, '\bredemption\b') THEN 'Redemption'
            WHEN regexp_matches(t, '\bname\s+change\b') THEN 'Name Change'
            ELSE 'Other' END AS action_type
FROM items
