SELECT emp_id, full_name, salary, dept_id, title
FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM employee_changes c WHERE c.op = 'DELETE' AND c.emp_id = e.emp_id)
