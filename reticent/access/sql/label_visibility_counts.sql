WITH labels AS (
    SELECT label_level, list_sort(list_distinct(coalesce(label_compartments, []))) AS needed,
           count(*) AS n
    FROM employees GROUP BY ALL
), judged AS (
    SELECT principal, n,
           CASE WHEN NOT coalesce(label_level <= clearance, false) THEN 'level'
                WHEN NOT list_has_all(coalesce(compartments, []), needed) THEN 'compartment'
                ELSE 'visible' END AS outcome
    FROM db_principals LEFT JOIN labels ON true
    WHERE kind = 'user'
)
SELECT principal,
       coalesce(sum(n) FILTER (outcome = 'visible'), 0)::BIGINT AS visible_rows,
       coalesce(sum(n) FILTER (outcome = 'level'), 0)::BIGINT AS hidden_by_level,
       coalesce(sum(n) FILTER (outcome = 'compartment'), 0)::BIGINT AS hidden_by_compartment
FROM judged
GROUP BY principal
