-- uses: department_means, differencing_audit
SELECT dept_id, if(n >= 3, mean, NULL) AS safe_avg_salary, if(n >= 3, n, NULL) AS group_size,
       (SELECT count(DISTINCT emp_id) FROM differencing_audit a
        WHERE a.dept_id IS NOT DISTINCT FROM d.dept_id) AS exposed_employees
FROM department_means d
