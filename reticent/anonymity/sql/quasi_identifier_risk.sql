-- uses: described_employees
WITH subsets AS (
    SELECT list_filter(['dept_id', 'division', 'grade', 'salary_band', 'title'],
                       lambda c, i: (bits >> (i - 1)) & 1 = 1) AS chosen, bits
    FROM range(1, 32) r(bits)
), classes AS (
    SELECT bits, count(*) AS n,
           list_filter([dept_id::VARCHAR, division, grade, floor(floor(salary) / 1000)::VARCHAR,
               title],
                       lambda c, i: (bits >> (i - 1)) & 1 = 1) AS shown
    FROM described_employees, subsets GROUP BY bits, shown
)
SELECT array_to_string(chosen, ',') AS quasi_ids, count(n) AS n_classes,
       count(*) FILTER (n = 1) AS unique_people,
       coalesce(sum(n) FILTER (n < 3), 0)::BIGINT AS people_below_k
FROM subsets LEFT JOIN classes USING (bits)
GROUP BY chosen
