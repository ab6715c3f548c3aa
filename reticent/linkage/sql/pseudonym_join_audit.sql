WITH people AS (SELECT * FROM employees JOIN admin_map USING (emp_id))
SELECT 'names' AS release_name, n.name_public_id AS public_id, n.full_name,
       CAST(NULL AS DECIMAL(19, 4)) AS salary, count(*) AS n_candidates
FROM people n JOIN people s ON n.name_public_id = s.salary_public_id
GROUP BY n.emp_id, n.name_public_id, n.full_name
UNION ALL
SELECT 'salaries', s.salary_public_id, NULL, s.salary, count(*)
FROM people n JOIN people s ON n.name_public_id = s.salary_public_id
GROUP BY s.emp_id, s.salary_public_id, s.salary
