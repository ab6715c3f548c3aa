-- The unguarded size and mean salary of each department.
-- uses: salary_units
SELECT dept_id, count(*) AS n,
       ((sum(units) // count(*))::DECIMAL(24, 0) * 0.0001)::DECIMAL(19, 4) AS mean
FROM salary_units GROUP BY ALL
