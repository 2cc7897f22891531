-- Daily voice conversations and transferred calls from :since on.
-- Edit freely: the source tables are registered under their own names.
WITH conversations AS (
  SELECT to_date(created_at) AS day, count(DISTINCT conversation_id) AS voice_conversations
  FROM support_conversation
  WHERE flow_type = 'VOICE' AND created_at >= :since
  GROUP BY to_date(created_at)
), transfers AS (
  SELECT to_date(call_ts) AS day, count(DISTINCT call_id) AS transferred_calls
  FROM call_log
  WHERE call_type = '3rd party transfer' AND call_ts >= :since
  GROUP BY to_date(call_ts)
)
SELECT coalesce(c.day, t.day) AS day,
       coalesce(c.voice_conversations, 0) AS voice_conversations,
       coalesce(t.transferred_calls, 0) AS transferred_calls
FROM conversations c FULL OUTER JOIN transfers t ON c.day = t.day
