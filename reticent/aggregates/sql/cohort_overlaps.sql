-- Every two cohorts that share a member, with their sizes.
-- uses: cohort_people, cohort_sizes
SELECT cohort_a, cohort_b, n_shared, a.n AS size_a, b.n AS size_b
FROM (SELECT x.cohort_id AS cohort_a, y.cohort_id AS cohort_b, count(*) AS n_shared
      FROM cohort_people x JOIN cohort_people y ON x.emp_id = y.emp_id AND x.cohort_id < y.cohort_id
      GROUP BY ALL)
JOIN cohort_sizes a ON a.cohort_id = cohort_a
JOIN cohort_sizes b ON b.cohort_id = cohort_b
