-- uses: request_closures, declared_dependencies, sensitive_attributes
WITH RECURSIVE gaps AS (
    SELECT *, epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY principal ORDER BY ts) AS gap
    FROM request_closures WHERE principal IS NOT NULL AND len(secrets) = 0
), numbered AS (
    SELECT *, count(*) FILTER (gap >= 1800000000) OVER (PARTITION BY principal ORDER BY ts) AS run
    FROM gaps
), sessions AS (
    SELECT principal, run, min(ts) AS session_start, max(ts) AS session_end, count(*) AS n_requests,
           list_distinct(flatten(list(asked))) AS asked
    FROM numbered GROUP BY principal, run
), growing(principal, run, known) AS (
    SELECT principal, run, asked FROM sessions
    UNION ALL
    SELECT principal, run, known || list(DISTINCT rhs)
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN declared_dependencies ON lhs[1] = attr
    WHERE list_has_all(known, lhs) AND NOT list_contains(known, rhs)
    GROUP BY principal, run, known
)
SELECT principal, session_start, session_end, n_requests,
       string_agg(attr, ',' ORDER BY attr) AS inferred_sensitive
FROM (SELECT DISTINCT principal, run, unnest(known) AS attr FROM growing)
JOIN sensitive_attributes USING (attr)
JOIN sessions USING (principal, run)
GROUP BY ALL
