-- Stored match verdicts against the match rule re-applied to each sheet row.
SELECT conversation_id, routed_department, actual_skill, expected_skill, is_match, recomputed,
       coalesce(is_match = recomputed, false) AS agrees
FROM (
  SELECT *,
         CASE WHEN (coalesce(actual_skill, '') <> '' AND coalesce(expected_skill, '') <> ''
                    AND actual_skill = expected_skill)
                   OR coalesce(routed_department, '') = '' THEN '1' ELSE '0' END AS recomputed
  FROM audit_sheet
)
