SELECT emp_id, 'no_department' AS problem FROM employees ANTI JOIN departments USING (dept_id)
UNION ALL
SELECT emp_id, 'no_title' FROM employees ANTI JOIN titles ON title = title_name
UNION ALL
SELECT emp_id, 'no_bonus_rule' FROM employees e
WHERE NOT EXISTS (SELECT 1 FROM titles t JOIN bonus_map b USING (grade)
                  WHERE t.title_name = e.title AND b.dept_id = e.dept_id)
UNION ALL
SELECT emp_id, 'no_pseudonym' FROM employees ANTI JOIN admin_map USING (emp_id)
