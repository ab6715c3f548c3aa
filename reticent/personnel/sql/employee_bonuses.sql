SELECT e.emp_id, b.bonus
FROM employees e, titles t, bonus_map b
WHERE t.title_name = e.title AND b.grade = t.grade AND b.dept_id = e.dept_id
