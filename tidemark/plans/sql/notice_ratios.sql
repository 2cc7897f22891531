-- Ratio of every notice sentence as written: the leftmost match of the first of four
-- case-insensitive patterns that matches at all, else ''.
WITH items AS (
    SELECT envelope_id, CAST(x.pos - 1 AS INTEGER) AS pos,
           trim(regexp_replace(x.n ->> 'action_details', '[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g')) AS t
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) WITH ORDINALITY AS x(n, pos)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
)
SELECT envelope_id, pos,
       CASE WHEN t IS NULL THEN NULL
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?\s+for\s+\d+(?:\.\d+)?') THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?\s+for\s+\d+(?:\.\d+)?')
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?:\d+(?:\.\d+)?') THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?:\d+(?:\.\d+)?')
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?\s*-\s*for\s*-\s*\d+(?:\.\d+)?')
                THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?\s*-\s*for\s*-\s*\d+(?:\.\d+)?')
            WHEN regexp_matches(t, '(?i)\d+(?:\.\d+)?\s+to\s+\d+(?:\.\d+)?') THEN regexp_extract(t, '(?i)\d+(?:\.\d+)?\s+to\s+\d+(?:\.\d+)?')
            ELSE '' END AS ratio
FROM items
