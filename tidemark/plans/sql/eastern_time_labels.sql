-- US Eastern wall-clock text of each conversation's UTC creation time.
SELECT conversation_id, created_at,
       strftime((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%B %d, %Y %-I:%M ')
         || lower(strftime((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%p')) AS feed_style,
       strftime((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%Y-%m-%d %-I:%M ')
         || lower(strftime((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%p')) AS audit_style
FROM (SELECT DISTINCT conversation_id, created_at FROM support_conversation)
