-- Replays each key: it is present if the insert or delete before an event was an insert.
-- uses: employee_events
WITH replayed AS (
    SELECT *,
           coalesce(last_value(nullif(op, 'UPDATE') IGNORE NULLS) OVER (
               PARTITION BY emp_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) = 'INSERT', false) AS was_present
    FROM employee_events
)
SELECT emp_id,
       last(full_name ORDER BY place) FILTER (list_contains(writes, 'full_name')) AS full_name,
       last(salary ORDER BY place) FILTER (list_contains(writes, 'salary')) AS salary,
       last(dept_id ORDER BY place) FILTER (list_contains(writes, 'dept_id')) AS dept_id,
       last(title ORDER BY place) FILTER (list_contains(writes, 'title')) AS title,
       last(label_level ORDER BY place) FILTER (op = 'INSERT') AS label_level
FROM replayed
WHERE was_present = (op <> 'INSERT')
GROUP BY emp_id
HAVING last(op ORDER BY place) <> 'DELETE'
