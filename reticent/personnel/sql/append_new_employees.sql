-- uses: new_hires
SELECT emp_id, full_name, salary, dept_id, title, label_level, false AS is_new FROM employees
UNION ALL
SELECT emp_id, full_name, salary, dept_id, title, NULL, true FROM new_hires
