-- uses: merge_employee_changes
WITH earlier AS (
    SELECT salary, emp_id AS old_emp_id, salary_public_id AS old_public_id
    FROM employees JOIN admin_map USING (emp_id)
    QUALIFY count(*) OVER (PARTITION BY salary) = 1
), later AS (
    SELECT salary, emp_id AS new_emp_id FROM merge_employee_changes
    QUALIFY count(*) OVER (PARTITION BY salary) = 1
)
SELECT salary, old_emp_id, new_emp_id, old_public_id, old_emp_id = new_emp_id AS is_correct
FROM earlier JOIN later USING (salary)
