-- uses: salary_units
WITH grouped AS (
    SELECT *, nullif(least((row_number() OVER (PARTITION BY dept_id ORDER BY salary,
           emp_id) + 2) // 3,
                           count(*) OVER (PARTITION BY dept_id) // 3), 0) AS group_no
    FROM salary_units
)
SELECT emp_id, dept_id, group_no, nullif(count(group_no) OVER neighbours, 0) AS group_size,
       ((sum(units) OVER neighbours // group_size)::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4)
           AS masked_salary
FROM grouped
WINDOW neighbours AS (PARTITION BY dept_id, group_no)
