SELECT dept_id, title, count(*) AS class_size, min(emp_id) AS first_emp_id
FROM employees GROUP BY ALL HAVING count(*) < 3
