WITH people AS (
    FROM employees JOIN admin_map USING (emp_id)
), l AS (
    SELECT 'name_public_id' AS left_column, name_public_id AS shown FROM people
    UNION ALL SELECT 'full_name', full_name FROM people
), r AS (
    SELECT 'salary_public_id' AS right_column, salary_public_id AS shown FROM people
    UNION ALL SELECT 'salary', salary::VARCHAR FROM people
)
SELECT left_column, right_column, count(DISTINCT shown) AS shared_values,
       count(shown) AS matching_pairs, count(shown) > 0 AS is_linkable
FROM (FROM (VALUES ('name_public_id'), ('full_name')) a(left_column),
           (VALUES ('salary_public_id'), ('salary')) b(right_column))
LEFT JOIN (FROM l JOIN r USING (shown)) USING (left_column, right_column)
GROUP BY ALL
