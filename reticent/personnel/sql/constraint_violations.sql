-- uses: judged_changes
WITH t AS (
    SELECT emp_id, full_name, salary, title FROM employees
    UNION ALL
    SELECT emp_id, full_name, salary, title FROM judged_changes WHERE op = 'INSERT'
), broken AS (
    SELECT emp_id, 'duplicate_key' AS rule_name FROM t
    WHERE emp_id IN (SELECT emp_id FROM t GROUP BY emp_id HAVING count(*) > 1)
    UNION ALL SELECT emp_id, 'null_key' FROM t WHERE emp_id IS NULL
    UNION ALL SELECT emp_id, 'null_name' FROM t WHERE full_name IS NULL
    UNION ALL SELECT emp_id, 'null_salary' FROM t WHERE salary IS NULL
    UNION ALL SELECT emp_id, 'long_name' FROM t WHERE length(full_name) > 100
    UNION ALL SELECT emp_id, 'long_title' FROM t WHERE length(title) > 50
)
SELECT emp_id, rule_name, count(*) AS n_rows FROM broken GROUP BY ALL
