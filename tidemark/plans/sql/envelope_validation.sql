-- Per saved envelope: whether the body is one JSON object, its status and version, and
-- whether the declared notice count equals the length of the stored list.
WITH checked AS (
    SELECT envelope_id, file_name, body,
           coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false) AS valid
    FROM envelopes
), fields AS (
    SELECT envelope_id, file_name, valid,
           CASE WHEN valid THEN body ->> '$.metadata.status' END AS status,
           CASE WHEN valid THEN body ->> '$.metadata.scraper_version' END AS scraper_version,
           CASE WHEN valid THEN TRY_CAST(body ->> '$.metadata.total_actions' AS BIGINT) END AS declared,
           CASE WHEN valid THEN coalesce(json_array_length(body, '$.corporate_actions'), 0) END AS actual
    FROM checked
)
SELECT envelope_id, file_name, valid, status, scraper_version, declared,
       CAST(actual AS BIGINT) AS actual, coalesce(declared = actual, false) AS consistent
FROM fields
