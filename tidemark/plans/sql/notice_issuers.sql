-- Company and ticker of every notice sentence: the first of three patterns that gives both,
-- else the first parenthesised ticker and the text before 'performed' or '('; the company
-- then drops the dots after a final legal suffix.
WITH items AS (
    SELECT envelope_id, CAST(x.pos - 1 AS INTEGER) AS pos,
           trim(regexp_replace(x.n ->> 'action_details', '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) WITH ORDINALITY AS x(n, pos)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), picked AS (
    SELECT envelope_id, pos, t,
           CASE WHEN regexp_matches(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed') THEN 1
                WHEN regexp_matches(t, '^([^(]+?)\s*\([^)]*\)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)\s*performed') THEN 2
                WHEN regexp_matches(t, '^([^(]+?)\s*\(\s*([A-Z]{1,6}(?:\.[A-Z])?)\s*\)') THEN 3
                ELSE 0 END AS rule
    FROM items
), raw AS (
    SELECT envelope_id, pos, t,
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
)
SELECT envelope_id, pos,
       CASE WHEN t IS NOT NULL
            THEN trim(regexp_replace(trim(company), '\s+(Inc|Corp|Ltd|LLC|Co)\.*$', ' \1')) END
           AS company,
       CASE WHEN t IS NOT NULL THEN ticker END AS ticker
FROM raw
