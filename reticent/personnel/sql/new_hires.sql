-- The earliest valid insert of each key that the employee table lacks.
-- uses: judged_changes
SELECT * FROM judged_changes
WHERE op = 'INSERT' AND verdict = 'valid' AND emp_id NOT IN (SELECT emp_id FROM employees)
QUALIFY place = min(place) OVER (PARTITION BY emp_id)
