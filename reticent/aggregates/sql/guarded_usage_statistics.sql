WITH uses AS (
    SELECT DISTINCT request_id, touch.object_name, timezone('UTC', ts)::DATE AS request_date,
           if(est_rows IS NULL, NULL, principal) AS person,
           if(principal IS NULL, NULL, est_rows) AS n
    FROM (SELECT *, unnest(touches) AS touch FROM access_requests)
    WHERE touch.object_name IS NOT NULL
)
SELECT object_name, request_date,
       CASE WHEN count(DISTINCT person) >= 3
            THEN ((sum(n) * 10000 // count(n))::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4)
       END AS safe_avg_rows,
       CASE WHEN count(DISTINCT person) >= 3 THEN count(DISTINCT person) END AS n_people
FROM uses
GROUP BY object_name, request_date
