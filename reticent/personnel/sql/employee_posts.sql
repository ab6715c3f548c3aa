SELECT emp_id, dept_name, title FROM employees JOIN departments USING (dept_id)
