-- uses: employee_events
SELECT emp_id,
       last(full_name ORDER BY place) FILTER (list_contains(writes, 'full_name')) AS full_name,
       last(salary ORDER BY place) FILTER (list_contains(writes, 'salary')) AS salary,
       last(dept_id ORDER BY place) FILTER (list_contains(writes, 'dept_id')) AS dept_id,
       last(title ORDER BY place) FILTER (list_contains(writes, 'title')) AS title,
       count(*) FILTER (place > 0 AND len(writes) > 0) AS updates_applied
FROM employee_events
WHERE place = 0 OR op = 'UPDATE'
GROUP BY emp_id
HAVING min(place) = 0
