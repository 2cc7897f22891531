-- Stored notice fields against those derived again from each notice's own sentence: company
-- and ticker by the issuer rules, type by the first matching type pattern, ratio by the first
-- matching ratio pattern. A flag is true only when the stored value equals the derived one.
WITH items AS (
    SELECT envelope_id, CAST(x.pos - 1 AS INTEGER) AS pos,
           x.n ->> 'company' AS s_company, x.n ->> 'ticker' AS s_ticker,
           x.n ->> 'action_type' AS s_action_type, x.n ->> 'ratio' AS s_ratio,
           trim(regexp_replace(x.n ->> 'action_details', '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) WITH ORDINALITY AS x(n, pos)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), picked AS (
    SELECT *,
           CASE WHEN regexp_matches(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed') THEN 1
                WHEN regexp_matches(t, '^([^(]+?)\s*\([^)]*\)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed') THEN 2
                WHEN regexp_matches(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)') THEN 3
                ELSE 0 END AS rule
    FROM items
), raw AS (
    SELECT *,
           CASE rule
               WHEN 1 THEN regexp_extract(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed', 1)
               WHEN 2 THEN regexp_extract(t, '^([^(]+?)\s*\([^)]*\)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed', 1)
               WHEN 3 THEN regexp_extract(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)', 1)
               ELSE regexp_extract(t, '^([^(]+?)(?:\s+performed|\s+\()', 1) END AS company,
           CASE rule
               WHEN 1 THEN regexp_extract(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed', 2)
               WHEN 2 THEN regexp_extract(t, '^([^(]+?)\s*\([^)]*\)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed', 2)
               WHEN 3 THEN regexp_extract(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)', 2)
               ELSE regexp_extract(t, '\(([A-Z]{1,6}(?:\.[A-Z])?)\)', 1) END AS ticker
    FROM picked
), derived AS (
    SELECT envelope_id, pos, s_company, s_ticker, s_action_type, s_ratio,
           CASE WHEN t IS NOT NULL
                THEN trim(regexp_replace(trim(company), '\s+(Inc|Corp|Ltd|LLC|Co)\.*$', ' \1')) END
               AS company,
           CASE WHEN t IS NOT NULL THEN ticker END AS ticker,
           CASE WHEN t IS NULL THEN NULL
            WHEN regexp_matches(lower(t), '\bconsolidation\b') THEN 'Consolidation'
            WHEN regexp_matches(lower(t), '\b(stock|forward)\s+split\b') THEN 'Stock Split'
            WHEN regexp_matches(lower(t), '\bmerger\b') THEN 'Merger'
            WHEN regexp_matches(lower(t), '\bspin-?off\b') THEN 'Spinoff'
            WHEN regexp_matches(lower(t), '\bdividend\b') THEN 'Dividend'
            WHEN regexp_matches(lower(t), '\bacquisition\b') THEN 'Acquisition'
            WHEN regexp_matches(lower(t), '\bliquidation\b') THEN 'Liquidation'
            WHEN regexp_matches(lower(t), '\brights\s+distribution\b') THEN 'Rights Distribution'
            WHEN regexp_matches(lower(t), '\breorganization\b') THEN 'Reorganization'
            WHEN regexp_matches(lower(t), '\bredemption\b') THEN 'Redemption'
            WHEN regexp_matches(lower(t), '\bname\s+change\b') THEN 'Name Change'
            ELSE 'Other' END AS action_type,
           CASE WHEN t IS NULL THEN NULL
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?\s+for\s+\d+(?:\.\d+)?') THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?\s+for\s+\d+(?:\.\d+)?')
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?:\d+(?:\.\d+)?') THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?:\d+(?:\.\d+)?')
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?\s*-\s*for\s*-\s*\d+(?:\.\d+)?')
                THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?\s*-\s*for\s*-\s*\d+(?:\.\d+)?')
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?\s+to\s+\d+(?:\.\d+)?') THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?\s+to\s+\d+(?:\.\d+)?')
            ELSE '' END AS ratio
    FROM raw
)
SELECT envelope_id, pos, company, ticker, action_type, ratio,
       coalesce(s_company = company, false) AS company_ok,
       coalesce(s_ticker = ticker, false) AS ticker_ok,
       coalesce(s_action_type = action_type, false) AS type_ok,
       coalesce(s_ratio = ratio, false) AS ratio_ok
FROM derived
