SELECT emp_id, full_name, salary FROM employees
