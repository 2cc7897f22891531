-- Voice conversations per tag: how many were deflected and how they were rated.
WITH voice AS (
    SELECT DISTINCT conversation_id, undeflected, csat, tags
    FROM support_conversation
    WHERE flow_type = 'VOICE'
), listed AS (
    SELECT *, CASE WHEN json_valid(tags) AND json_type(tags) = 'ARRAY'
                   THEN list_distinct(CAST(CAST(tags AS JSON) AS VARCHAR[])) END AS names
    FROM voice
), tagged AS (
    SELECT undeflected, csat, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS tag
    FROM listed
)
SELECT tag, count(*) AS conversations, count(undeflected) AS labelled,
       count(*) FILTER (NOT undeflected) AS deflected,
       count(*) FILTER (NOT undeflected) / nullif(count(undeflected), 0) AS deflection_rate,
       count(*) FILTER (csat IN ('1', '2', '3', '4', '5')) AS rated,
       avg(TRY_CAST(csat AS INTEGER)) FILTER (csat IN ('1', '2', '3', '4', '5')) AS mean_csat
FROM tagged
GROUP BY tag
