-- uses: cohort_people
SELECT cohort_id, dept_id,
       ((sum(units) // count(*))::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4) AS avg_salary,
       count(*) AS group_size
FROM cohort_people GROUP BY ALL
