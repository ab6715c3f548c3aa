-- uses: cohort_people
SELECT cohort_id, count(emp_id) AS n
FROM (SELECT DISTINCT cohort_id FROM cohort_members) LEFT JOIN cohort_people USING (cohort_id)
GROUP BY cohort_id
