WITH ids AS (SELECT emp_id, unnest([name_public_id, salary_public_id]) AS id FROM admin_map)
SELECT emp_id, 'unmapped' AS problem FROM employees ANTI JOIN admin_map USING (emp_id)
UNION SELECT emp_id, 'leaver' FROM admin_map ANTI JOIN employees USING (emp_id)
UNION SELECT emp_id, 'null_id' FROM ids WHERE id IS NULL
UNION SELECT emp_id, 'same_ids' FROM admin_map WHERE name_public_id = salary_public_id
UNION SELECT emp_id, 'shared_id' FROM ids
      WHERE id IN (SELECT id FROM ids GROUP BY id HAVING count(DISTINCT emp_id) > 1)
