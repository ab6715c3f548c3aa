-- Each cohort's distinct members who are employees.
-- uses: salary_units
SELECT DISTINCT cohort_id, emp_id, dept_id, units
FROM cohort_members JOIN salary_units USING (emp_id)
