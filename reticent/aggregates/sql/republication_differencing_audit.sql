-- uses: new_hires, salary_units
WITH staff AS (
    SELECT emp_id, dept_id, DATE '-infinity' AS hire_date, units FROM salary_units
    UNION ALL
    SELECT emp_id, dept_id, timezone('UTC', ts)::DATE, (salary::DECIMAL(30, 4) * 10000)::HUGEINT
    FROM new_hires
), running AS (
    SELECT *, count(*) OVER so_far AS n, sum(units) OVER so_far AS total,
           count(*) OVER (PARTITION BY dept_id, hire_date) AS same_day
    FROM staff
    WINDOW so_far AS (PARTITION BY dept_id ORDER BY hire_date)
)
SELECT emp_id, dept_id, hire_date, n - 1 AS size_before,
       ((total // n * n - (total - units) // (n - 1) * (n - 1))::DECIMAL(30,
           0) * 0.0001)::DECIMAL(38, 4)
           AS inferred_salary
FROM running
WHERE same_day = 1 AND n > 3
