-- uses: column_access
WITH permitted AS (
    SELECT column_name FROM column_access
    WHERE principal = 'front_desk' AND object_name = 'v_staff_names' AND effect = 'ALLOW'
      AND column_name IN ('full_name', 'emp_id')
)
SELECT CASE WHEN 'full_name' IN (FROM permitted) THEN full_name END AS full_name,
       CASE WHEN 'emp_id' IN (FROM permitted) THEN emp_id END AS emp_id
FROM employees
WHERE EXISTS (FROM permitted)
