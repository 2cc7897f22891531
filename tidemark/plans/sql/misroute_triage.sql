-- Mismatched conversations with the nearest call of the same ten digits within a day, and what lies behind the mismatch.
WITH mismatches AS (
    SELECT conversation_id, any_value(routed_department) AS routed_department, any_value(chat_created_ts) AS created_at
    FROM {{routing_audit}}
    GROUP BY conversation_id
    HAVING max(is_match) = 0
), numbers AS (
    SELECT m.*, regexp_extract(regexp_replace(c.from_number, '[^0-9]', '', 'g'), '^1?([0-9]{10})$', 1) AS number
    FROM mismatches m JOIN {{conversation_metadata}} c USING (conversation_id)
), calls AS (
    SELECT *, regexp_extract(regexp_replace(caller_number, '[^0-9]', '', 'g'), '^1?([0-9]{10})$', 1) AS number
    FROM {{first_queued_segments}}
), near AS (
    SELECT n.conversation_id, c.call_id, c.actual_skill
    FROM numbers n
    JOIN calls c ON n.number = c.number AND n.number <> ''
     AND abs(epoch_us(n.created_at) // 1000 - epoch_us(c.call_ts) // 1000) < 86400000
    QUALIFY row_number() OVER (PARTITION BY n.conversation_id
                               ORDER BY abs(epoch_us(n.created_at) // 1000 - epoch_us(c.call_ts) // 1000), c.call_ts, c.call_id) = 1
), judged AS (
    SELECT n.*, near.call_id, near.actual_skill,
           list_sort(coalesce((SELECT list(DISTINCT expected_skill) FROM skill_map
                               WHERE expected_skill IS NOT NULL AND lower(trim(department)) = lower(trim(n.routed_department))), [])) AS expected_skills
    FROM numbers n LEFT JOIN near USING (conversation_id)
)
SELECT conversation_id, routed_department, call_id, actual_skill, expected_skills,
       CASE WHEN coalesce(number, '') = '' THEN 'no_number' WHEN call_id IS NULL THEN 'no_call'
            WHEN len(expected_skills) = 0 THEN 'no_skill' WHEN list_contains(expected_skills, actual_skill) THEN 'audit_fault'
            ELSE 'misrouted' END AS cause
FROM judged
