SELECT emp_id, full_name, salary, dept_id, title, label_level
FROM employees, db_principals
WHERE principal = 'svc_reporting' AND label_level <= clearance
  AND list_has_all(coalesce(compartments, []), list_distinct(coalesce(label_compartments, [])))
