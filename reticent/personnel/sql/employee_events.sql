-- The valid changes, after the original rows written as inserts at place 0.
-- uses: judged_changes
SELECT emp_id, 0 AS place, 'INSERT' AS op, ['full_name', 'salary', 'dept_id', 'title'] AS writes,
       full_name, salary, dept_id, title, label_level
FROM employees
UNION ALL
SELECT emp_id, place, op, writes, full_name, salary, dept_id, title, NULL
FROM judged_changes WHERE verdict = 'valid'
