-- uses: column_access, bypasses
WITH readable AS (
    SELECT *, EXISTS (SELECT 1 FROM bypasses b
                      WHERE b.principal = a.principal AND b.view_name = a.object_name
                        AND b.view_column = a.column_name AND b.is_direct) AS leaks
    FROM column_access a WHERE kind = 'role' AND effect = 'ALLOW'
)
SELECT principal AS role_name, object_name AS view_name,
       coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (NOT leaks), '')
           AS keep_columns,
       string_agg(column_name, ',' ORDER BY column_name) FILTER (leaks) AS drop_columns
FROM readable
GROUP BY ALL
HAVING bool_or(leaks)
