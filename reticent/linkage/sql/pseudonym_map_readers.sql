-- uses: column_access
SELECT principal, string_agg(column_name, ',' ORDER BY column_name) AS map_columns,
       count(*) AS n_columns
FROM column_access
WHERE kind = 'user' AND effect = 'ALLOW' AND object_name = 'admin_map'
GROUP BY principal
HAVING n_columns > 1
