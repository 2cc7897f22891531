-- Distinct destination keys with surrounding whitespace removed, blanks dropped.
SELECT DISTINCT regexp_replace(conversation_id, '^\s+|\s+$', '', 'g') AS sheet_key
FROM audit_sheet
WHERE conversation_id IS NOT NULL
  AND regexp_replace(conversation_id, '^\s+|\s+$', '', 'g') <> ''
