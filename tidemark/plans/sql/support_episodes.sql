-- Conversations of each named customer, cut into episodes where more than seven days lie between two.
WITH contacts AS (
    SELECT DISTINCT conversation_id, user_id, created_at, upper(coalesce(flow_type, '')) AS channel, undeflected
    FROM support_conversation
    WHERE user_id <> 'anonymous-voice' AND trim(user_id, E' \t\n\r') <> ''
), marked AS (
    SELECT *, coalesce(created_at - lag(created_at) OVER w > INTERVAL 168 HOURS, true) AS begins
    FROM contacts
    WINDOW w AS (PARTITION BY user_id ORDER BY created_at, conversation_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY user_id ORDER BY created_at, conversation_id
                                            ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
)
SELECT user_id, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS conversations,
       list(channel ORDER BY created_at, conversation_id) AS path,
       NOT list(undeflected ORDER BY created_at, conversation_id)[-1] AS deflected
FROM numbered
GROUP BY user_id, episode
