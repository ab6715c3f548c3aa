-- uses: post_means, department_means
SELECT d.dept_id, (d.n - sum(p.n))::BIGINT AS hidden_people,
       (d.mean * d.n - sum(p.mean * p.n))::DECIMAL(38, 4) AS inferred_total,
       ((d.n + sum(p.n))::BIGINT * 0.0001)::DECIMAL(19, 4) AS error_bound
FROM department_means d JOIN post_means p ON p.dept_id IS NOT DISTINCT FROM d.dept_id AND p.n >= 3
GROUP BY d.dept_id, d.n, d.mean
HAVING hidden_people IN (1, 2)
