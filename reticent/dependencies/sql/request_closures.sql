-- Each request with its closure and the sensitive part of that, grown one step at a time.
-- uses: request_attributes, declared_dependencies, sensitive_attributes
WITH RECURSIVE growing(asked, known) AS (
    SELECT DISTINCT asked, asked FROM request_attributes
    UNION ALL
    SELECT asked, known || list(DISTINCT rhs)
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN declared_dependencies ON lhs[1] = attr
    WHERE list_has_all(known, lhs) AND NOT list_contains(known, rhs)
    GROUP BY asked, known
), closed AS (
    SELECT asked, list_sort(arg_max(known, len(known))) AS known FROM growing GROUP BY asked
), exposed AS (
    SELECT asked, list(attr ORDER BY attr) AS secrets
    FROM (SELECT asked, unnest(known) AS attr FROM closed) JOIN sensitive_attributes USING (attr)
    GROUP BY asked
)
SELECT r.*, known, coalesce(secrets, []) AS secrets
FROM request_attributes r JOIN closed USING (asked) LEFT JOIN exposed USING (asked)
