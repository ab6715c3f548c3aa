-- uses: post_means, department_means
WITH labelled AS (
    SELECT 'department' AS group_level, dept_id, NULL AS title, n, mean,
           if(n < 3, 'small', 'shown') AS status
    FROM department_means
    UNION ALL
    SELECT 'title', dept_id, title, n, mean,
           CASE WHEN n < 3 THEN 'small'
                WHEN sum(n) FILTER (n < 3) OVER (PARTITION BY dept_id) < 3
                 AND row_number() OVER (PARTITION BY dept_id, n < 3 ORDER BY n,
                     title NULLS FIRST) = 1
                THEN 'complement' ELSE 'shown' END
    FROM post_means
)
SELECT group_level, dept_id, title, status,
       if(status = 'shown', mean, NULL) AS safe_avg_salary,
       if(status = 'shown', n, NULL) AS group_size
FROM labelled
