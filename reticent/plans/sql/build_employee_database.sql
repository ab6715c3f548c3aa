WITH checked_employees AS (
    SELECT *, emp_id IS NOT NULL AND count(*) OVER (PARTITION BY emp_id) = 1
              AND full_name IS NOT NULL AND salary IS NOT NULL
              AND length(full_name) <= 100 AND coalesce(length(title), 0) <= 50 AS sound
    FROM employees
), checked_map AS (
    SELECT *, emp_id IS NOT NULL AND count(*) OVER (PARTITION BY emp_id) = 1 AS sound FROM admin_map
), outcomes(table_name, was_read, sound, amount) AS (
    SELECT 'employees', true, sound, salary FROM checked_employees
    UNION ALL
    SELECT 'admin_map', true, sound, NULL FROM checked_map
    UNION ALL
    SELECT 'admin_map', false, true, NULL FROM checked_employees
    WHERE sound AND emp_id NOT IN (SELECT emp_id FROM checked_map WHERE sound)
    UNION ALL
    SELECT 'departments', true, dept_id IS NOT NULL AND count(*) OVER (PARTITION BY dept_id) = 1
           AND coalesce(length(dept_name), 0) <= 50, NULL FROM departments
    UNION ALL
    SELECT 'titles', true, title_name IS NOT NULL AND count(*) OVER (PARTITION BY title_name) = 1
           AND length(title_name) <= 50 AND coalesce(length(grade), 0) <= 1, NULL FROM titles
    UNION ALL
    SELECT 'bonus_map', true, dept_id IS NOT NULL AND grade IS NOT NULL AND length(grade) <= 1
           AND count(*) OVER (PARTITION BY dept_id, grade) = 1, bonus FROM bonus_map
)
SELECT table_name, count(*) FILTER (was_read) AS rows_read,
       count(*) FILTER (NOT sound) AS rows_rejected,
       count(*) FILTER (NOT was_read) AS rows_added, count(*) FILTER (sound) AS rows_stored,
       sum(amount) FILTER (sound) AS money_total
FROM (SELECT unnest(['employees', 'admin_map', 'departments', 'titles', 'bonus_map']) AS table_name)
LEFT JOIN outcomes USING (table_name)
GROUP BY table_name
