-- Caller number, session id, ticket id and routed department read from the metadata JSON.
SELECT conversation_id,
       CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.From') END END AS from_number,
       CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.session_id') END END AS session_id,
       CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.ticket_id') END END AS ticket_id,
       CASE WHEN json_valid(metadata) THEN CASE WHEN json_type(metadata) = 'OBJECT' THEN json_extract_string(metadata, '$.department_name') END END AS department_name
FROM (SELECT DISTINCT * FROM support_conversation)
