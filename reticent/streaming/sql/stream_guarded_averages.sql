-- uses: merge_employee_changes
SELECT dept_id,
       if(n >= 3, ((units // n)::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4), NULL) AS safe_avg_salary,
       if(n >= 3, n, NULL) AS group_size
FROM (SELECT dept_id, count(*) AS n, (sum(salary) * 10000)::HUGEINT AS units
      FROM merge_employee_changes GROUP BY dept_id)
