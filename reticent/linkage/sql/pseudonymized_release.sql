SELECT 'names' AS release_name, name_public_id AS public_id, full_name,
       NULL::DECIMAL(19, 4) AS salary
FROM employees JOIN admin_map USING (emp_id)
UNION ALL
SELECT 'salaries', salary_public_id, NULL, salary FROM employees JOIN admin_map USING (emp_id)
