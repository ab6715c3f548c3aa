-- Tries every attribute of a set, and every object with a dependency inside its closure.
-- uses: request_closures, declared_dependencies, sensitive_attributes
WITH RECURSIVE rejected AS (
    SELECT asked, known, count(*) AS n_requests FROM request_closures WHERE len(secrets) > 0
    GROUP BY ALL
), trials AS (
    SELECT asked, 'attribute' AS removal_kind, unnest(asked) AS removed FROM rejected
    UNION
    SELECT asked, 'object', object_name
    FROM (SELECT asked, unnest(known) AS rhs FROM rejected) JOIN declared_dependencies USING (rhs)
), growing(asked, removal_kind, removed, known) AS (
    SELECT *, [a FOR a IN asked IF removal_kind = 'object' OR a <> removed] FROM trials
    UNION ALL
    SELECT asked, removal_kind, removed, known || list(DISTINCT rhs)
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN declared_dependencies ON lhs[1] = attr
    WHERE list_has_all(known, lhs) AND NOT list_contains(known, rhs)
      AND (removal_kind = 'attribute' OR object_name <> removed)
    GROUP BY asked, removal_kind, removed, known
), safe AS (
    FROM trials
    EXCEPT
    SELECT asked, removal_kind, removed
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN sensitive_attributes USING (attr)
)
SELECT array_to_string(asked, ',') AS attributes, coalesce(removal_kind, 'none') AS removal_kind,
       coalesce(removed, '') AS removed, n_requests
FROM rejected LEFT JOIN safe USING (asked)
