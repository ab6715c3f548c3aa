-- Each change once, with the columns that it writes and the first constraint that it breaks.
WITH c AS (
    SELECT DISTINCT *,
           CASE op WHEN 'INSERT' THEN ['full_name', 'salary', 'dept_id', 'title']
                   WHEN 'UPDATE' THEN list_intersect(coalesce(set_columns, []),
                                                     ['full_name', 'salary', 'dept_id', 'title'])
                   ELSE [] END AS writes
    FROM employee_changes
)
SELECT *,
       row_number() OVER (ORDER BY ts, change_id) AS place,
       CASE WHEN op IS NULL OR op NOT IN ('INSERT', 'UPDATE', 'DELETE') THEN 'bad_op'
            WHEN emp_id IS NULL THEN 'null_key'
            WHEN list_contains(writes, 'full_name') AND full_name IS NULL THEN 'null_name'
            WHEN list_contains(writes, 'salary') AND salary IS NULL THEN 'null_salary'
            WHEN list_contains(writes, 'full_name') AND length(full_name) > 100 THEN 'long_name'
            WHEN list_contains(writes, 'title') AND length(title) > 50 THEN 'long_title'
            ELSE 'valid' END AS verdict
FROM c
