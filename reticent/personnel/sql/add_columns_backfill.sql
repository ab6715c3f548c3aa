-- uses: employee_events
WITH filled AS (
    SELECT emp_id,
           last(dept_id ORDER BY place) FILTER (list_contains(writes, 'dept_id')) AS dept_id,
           last(title ORDER BY place) FILTER (list_contains(writes, 'title')) AS title
    FROM employee_events WHERE op = 'UPDATE' GROUP BY emp_id
)
SELECT emp_id, e.full_name, e.salary, filled.dept_id, filled.title
FROM employees e LEFT JOIN filled USING (emp_id)
