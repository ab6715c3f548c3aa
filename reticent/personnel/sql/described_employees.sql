-- Each employee with what the lookup tables say, null where nothing matches.
SELECT e.emp_id, e.salary, e.dept_id, e.title, d.dept_name, d.division, t.grade, b.bonus
FROM employees e
LEFT JOIN departments d ON d.dept_id = e.dept_id
LEFT JOIN titles t ON t.title_name = e.title
LEFT JOIN bonus_map b ON b.dept_id = e.dept_id AND b.grade = t.grade
