-- uses: column_access
WITH permitted AS (
    SELECT column_name FROM column_access
    WHERE principal = 'front_desk' AND object_name = 'employees' AND effect = 'ALLOW'
      AND column_name IN ('emp_id', 'full_name', 'salary', 'dept_id', 'title')
)
SELECT CASE WHEN 'emp_id' IN (FROM permitted) THEN emp_id END AS emp_id,
       CASE WHEN 'full_name' IN (FROM permitted) THEN full_name END AS full_name,
       CASE WHEN 'salary' IN (FROM permitted) THEN salary END AS salary,
       CASE WHEN 'dept_id' IN (FROM permitted) THEN dept_id END AS dept_id,
       CASE WHEN 'title' IN (FROM permitted) THEN title END AS title
FROM employees
WHERE EXISTS (FROM permitted)
