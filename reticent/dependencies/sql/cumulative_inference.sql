-- Closes all that a principal has asked for, after each request that brings a new premise.
-- uses: request_closures, declared_dependencies, sensitive_attributes
WITH RECURSIVE accepted AS (
    SELECT *, row_number() OVER (PARTITION BY principal ORDER BY ts, request_id) AS n_requests
    FROM request_closures WHERE len(secrets) = 0
), news AS (
    SELECT principal, attr, min(n_requests) AS n_requests
    FROM (SELECT principal, n_requests, unnest(asked) AS attr FROM accepted)
    WHERE attr IN (SELECT unnest(lhs) FROM declared_dependencies)
    GROUP BY ALL
), growing(principal, n_requests, known) AS (
    SELECT DISTINCT principal, n_requests,
           list(attr) OVER (PARTITION BY principal ORDER BY n_requests)
    FROM news
    UNION ALL
    SELECT principal, n_requests, any_value(known) || list(DISTINCT rhs)
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN declared_dependencies ON lhs[1] = attr
    WHERE list_has_all(known, lhs) AND NOT list_contains(known, rhs)
    GROUP BY principal, n_requests
), firsts AS (
    SELECT principal, attr AS attribute_name, min(n_requests) AS n_requests
    FROM (SELECT principal, n_requests, unnest(known) AS attr FROM growing)
    JOIN sensitive_attributes USING (attr)
    GROUP BY ALL
)
SELECT principal, attribute_name, request_id, ts, n_requests
FROM firsts JOIN accepted USING (principal, n_requests)
