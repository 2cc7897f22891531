-- Accepted lines of printed audit result dumps: every line is split at each '|' and its cells
-- trimmed; blank, rule, footer and header lines are dropped, and only lines of exactly twelve
-- cells are kept.
WITH judged AS (
    SELECT dump_id, line_no,
           regexp_replace(line, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS t,
           list_transform(string_split(line, '|'),
                          lambda x: regexp_replace(x, '^[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS c
    FROM dump_lines
    WHERE line IS NOT NULL
)
SELECT dump_id, line_no,
       c[1] AS conversation_link, c[2] AS ticket_link, c[3] AS call_id,
       c[4] AS routed_department, c[5] AS actual_skill, c[6] AS expected_skill,
       c[7] AS is_match, c[8] AS abandoned, c[9] AS chat_created_ts_est,
       c[10] AS chat_created_ts, c[11] AS is_deflected, c[12] AS conversation_id
FROM judged
WHERE t <> ''
  AND NOT regexp_matches(t, '^[-+\s\x{0B}\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$')
  AND NOT regexp_matches(t, '^\(\d+ rows?\)$')
  AND c <> ['conversation_link', 'ticket_link', 'call_id', 'routed_department', 'actual_skill',
            'expected_skill', 'is_match', 'abandoned', 'chat_created_ts_est', 'chat_created_ts',
            'is_deflected', 'conversation_id']
  AND len(c) = 12
