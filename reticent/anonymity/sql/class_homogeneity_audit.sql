SELECT dept_id, title, sum(n)::BIGINT AS class_size, count(*) AS n_salaries,
       first(salary ORDER BY n DESC, salary) AS top_salary, max(n) AS top_count
FROM (SELECT dept_id, title, salary, count(*) AS n FROM employees GROUP BY ALL)
GROUP BY dept_id, title
HAVING class_size >= 3 AND n_salaries < 3
