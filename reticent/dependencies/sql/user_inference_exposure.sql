-- uses: column_access, declared_dependencies, sensitive_attributes
WITH RECURSIVE readable AS (
    FROM column_access WHERE kind = 'user' AND effect = 'ALLOW' AND attribute_name IS NOT NULL
), usable AS (
    SELECT principal, lhs, rhs FROM readable
    JOIN declared_dependencies USING (object_name, column_name)
), growing(principal, known, added, step) AS (
    SELECT principal, list(DISTINCT attribute_name), []::VARCHAR[], 0
    FROM readable WHERE object_kind <> 'lookup' GROUP BY principal
    UNION ALL
    SELECT principal, known || list(DISTINCT rhs), list(DISTINCT rhs), step + 1
    FROM growing JOIN usable USING (principal)
    WHERE list_has_all(known, lhs) AND NOT list_contains(known, rhs)
    GROUP BY principal, known, step
)
SELECT principal, attr AS attribute_name, step AS rounds
FROM (SELECT principal, unnest(added) AS attr, step FROM growing)
JOIN sensitive_attributes USING (attr)
