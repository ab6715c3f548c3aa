WITH people AS (
    FROM employees JOIN admin_map USING (emp_id)
    WHERE name_public_id IS NOT NULL AND salary_public_id IS NOT NULL
), shifts AS (
    SELECT 'emp_id' AS sort_order, 0 AS shift FROM people
    UNION ALL
    SELECT 'public_id', row_number() OVER (ORDER BY name_public_id, emp_id)
                      - row_number() OVER (ORDER BY salary_public_id, emp_id) FROM people
    UNION ALL
    SELECT 'value', row_number() OVER (ORDER BY full_name, emp_id)
                  - row_number() OVER (ORDER BY salary, emp_id) FROM people
)
SELECT sort_order, count(shift) AS n_rows, count(*) FILTER (shift = 0) AS n_correct,
       coalesce(sum(abs(shift)), 0)::BIGINT AS total_shift
FROM (VALUES ('emp_id'), ('public_id'), ('value')) o(sort_order) LEFT JOIN shifts USING (sort_order)
GROUP BY sort_order
