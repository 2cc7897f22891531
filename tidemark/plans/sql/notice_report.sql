-- One row of headline statistics over every stored notice of every valid envelope.
WITH notices AS (
    SELECT t.n ->> 'action_type' AS action_type, t.n ->> 'company' AS company,
           t.n ->> 'ratio' AS ratio,
           CASE WHEN regexp_full_match(t.n ->> 'date', '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(t.n ->> 'date', '%Y-%m-%d')::DATE END AS d
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) AS t(n)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), top_type AS (
    SELECT action_type, count(*) AS n FROM notices WHERE action_type IS NOT NULL
    GROUP BY action_type ORDER BY n DESC, action_type LIMIT 1
), top_company AS (
    SELECT company, count(*) AS n FROM notices WHERE company IS NOT NULL AND company <> ''
    GROUP BY company ORDER BY n DESC, company LIMIT 1
), top_ratio AS (
    SELECT ratio, count(*) AS n FROM notices WHERE ratio IS NOT NULL AND ratio <> ''
    GROUP BY ratio ORDER BY n DESC, ratio LIMIT 1
), overall AS (
    SELECT count(*) AS total, min(d) AS first_date, max(d) AS last_date,
           count(*) FILTER (WHERE action_type = 'Consolidation') AS consolidations,
           count(*) FILTER (WHERE action_type = 'Stock Split') AS splits
    FROM notices
), tenths AS (
    -- consolidations per split in tenths, rounded half up
    SELECT *, CASE WHEN splits > 0 THEN (20 * consolidations + splits) // (2 * splits) END AS per_split
    FROM overall
)
SELECT total AS total_notices,
       (SELECT action_type FROM top_type) AS top_action_type,
       ((2000 * (SELECT n FROM top_type) + total) // (2 * total)) / 10.0 AS top_action_type_pct,
       first_date, last_date, CAST(last_date - first_date AS INTEGER) AS span_days,
       (SELECT company FROM top_company) AS top_company,
       (SELECT n FROM top_company) AS top_company_notices,
       (SELECT ratio FROM top_ratio) AS top_ratio,
       (SELECT n FROM top_ratio) AS top_ratio_notices,
       '1:' || CAST(per_split // 10 AS VARCHAR) || '.' || CAST(per_split % 10 AS VARCHAR)
           AS splits_to_consolidations
FROM tenths
