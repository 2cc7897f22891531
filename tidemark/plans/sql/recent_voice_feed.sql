-- Newest 1,000 summarised voice conversations of the 2,880 minutes before the feed time.
SELECT conversation_id, conversation_url, csat,
       CASE WHEN undeflected = true THEN 'False' WHEN undeflected = false THEN 'True' END AS deflected,
       summary, created_at AS created_at_utc,
       strftime((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%B %d, %Y %-I:%M ')
         || lower(strftime((created_at AT TIME ZONE 'UTC') AT TIME ZONE 'America/New_York', '%p')) AS created_at_est,
       tags, metadata
FROM support_conversation
WHERE flow_type = 'VOICE' AND summary IS NOT NULL AND summary <> ''
  AND created_at >= TIMESTAMP '2025-11-15 00:00:00' - INTERVAL 2880 MINUTE
ORDER BY created_at DESC, conversation_id
LIMIT 1000
