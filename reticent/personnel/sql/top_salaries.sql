SELECT (row_number() OVER (ORDER BY salary DESC, emp_id))::INTEGER AS salary_rank,
       emp_id, full_name, salary, dept_id, title
FROM employees
QUALIFY salary_rank <= 3
