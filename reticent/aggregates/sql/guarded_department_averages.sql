-- uses: department_means
SELECT dept_id, if(n >= 3, mean, NULL) AS safe_avg_salary, if(n >= 3, n, NULL) AS group_size
FROM department_means
