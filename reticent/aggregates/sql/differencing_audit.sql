-- uses: cohort_people
WITH cells AS (
    SELECT cohort_id, dept_id, list(emp_id) AS people, count(*) AS n, sum(units) // count(*) AS mean
    FROM cohort_people GROUP BY ALL
)
SELECT a.cohort_id AS including_cohort, b.cohort_id AS excluding_cohort,
       (list_sum(a.people) - list_sum(b.people))::BIGINT AS emp_id, a.dept_id,
       a.n AS including_size,
       ((a.mean * a.n - b.mean * b.n)::DECIMAL(30, 0) * 0.0001)::DECIMAL(38, 4) AS inferred_salary,
       ((a.n + b.n) * 0.0001)::DECIMAL(19, 4) AS error_bound,
       b.n >= 3 AS passes_size_rule
FROM cells a JOIN cells b ON a.dept_id IS NOT DISTINCT FROM b.dept_id AND a.n = b.n + 1
WHERE list_has_all(a.people, b.people)
