WITH directory AS (
    SELECT dept_id, title, full_name FROM employees
    QUALIFY count(*) OVER (PARTITION BY dept_id, title) = 1
), pay AS (
    SELECT dept_id, title, salary_public_id, salary FROM employees JOIN admin_map USING (emp_id)
    WHERE salary_public_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY dept_id, title) = 1
)
SELECT * FROM directory JOIN pay USING (dept_id, title)
