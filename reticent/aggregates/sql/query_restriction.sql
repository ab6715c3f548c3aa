-- uses: cohort_sizes, cohort_overlaps
WITH judged AS (
    SELECT cohort_id, n, largest,
           coalesce(max(n_shared) FILTER (size_a BETWEEN 3 AND largest), 0) AS overlap
    FROM (SELECT *, (SELECT count(*) - 3 FROM employees) AS largest FROM cohort_sizes)
    LEFT JOIN cohort_overlaps ON cohort_b = cohort_id
    GROUP BY cohort_id, n, largest
)
SELECT cohort_id, n AS group_size, if(n BETWEEN 3 AND largest, overlap, NULL) AS max_overlap,
       CASE WHEN n < 3 THEN 'too_small' WHEN n > largest THEN 'too_large'
            WHEN overlap > 5 THEN 'overlap' ELSE 'accept' END AS decision
FROM judged
