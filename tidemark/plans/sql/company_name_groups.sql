-- Companies linked through shared tickers, grouped into connected components by a recursive
-- walk over the company-ticker edges; each group is named by its least company.
WITH RECURSIVE notices AS (
    SELECT t.n ->> 'company' AS company, t.n ->> 'ticker' AS ticker
    FROM envelopes,
         unnest(CAST(json_extract(body, '$.corporate_actions') AS JSON[])) AS t(n)
    WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
), companies AS (
    SELECT DISTINCT company FROM notices WHERE company IS NOT NULL AND company <> ''
), edges AS (
    SELECT DISTINCT company, ticker FROM notices
    WHERE company IS NOT NULL AND company <> '' AND ticker IS NOT NULL AND ticker <> ''
), pairs AS (
    SELECT a.company AS src, b.company AS dst
    FROM edges a JOIN edges b USING (ticker)
), reach(src, dst) AS (
    SELECT company, company FROM companies
    UNION
    SELECT r.src, p.dst FROM reach r JOIN pairs p ON r.dst = p.src
), groups AS (
    SELECT src AS company, min(dst) AS group_id FROM reach GROUP BY src
)
SELECT company, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM groups
