-- Feed deflection label and audit deflection flag, each with its own NULL rule.
SELECT conversation_id, undeflected,
       CASE WHEN undeflected = true THEN 'False' WHEN undeflected = false THEN 'True' END AS deflected,
       CAST(CASE WHEN undeflected THEN 0 ELSE 1 END AS INTEGER) AS is_deflected
FROM (SELECT DISTINCT conversation_id, undeflected FROM support_conversation)
