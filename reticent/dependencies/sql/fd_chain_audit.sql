-- uses: employee_posts
SELECT p.emp_id, b.dept_id AS bonus_dept_id, p.dept_name, p.title, t.grade, b.bonus,
       count(*) OVER (PARTITION BY p.emp_id) AS n_candidates
FROM employee_posts p, titles t, departments d, bonus_map b
WHERE t.title_name = p.title AND d.dept_name = p.dept_name
  AND b.dept_id = d.dept_id AND b.grade = t.grade
