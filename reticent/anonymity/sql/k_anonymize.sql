-- uses: described_employees
WITH generalized AS (
    SELECT [dept_id::VARCHAR, division, '*'][u + 1] AS unit, [title, grade, '*'][p + 1] AS post,
           coalesce((floor(floor(salary) / width)::BIGINT * width)::VARCHAR, '*') AS pay_band,
           u::INTEGER AS unit_level, p::INTEGER AS post_level, pay_level
    FROM described_employees, range(3) a(u), range(3) b(p),
         (VALUES (0, 1000), (1, 10000), (2, 50000), (3, NULL)) c(pay_level, width)
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY unit_level, post_level, pay_level, unit, post, pay_band)
        AS n
    FROM generalized
), best AS (
    SELECT unit_level, post_level, pay_level FROM sized
    GROUP BY unit_level, post_level, pay_level
    HAVING count(*) FILTER (n < 3) <= 0.05 * count(*)
    ORDER BY unit_level + post_level + pay_level, count(*) FILTER (n < 3), pay_level, post_level
    LIMIT 1
)
SELECT * EXCLUDE (n) FROM sized JOIN best USING (unit_level, post_level, pay_level) WHERE n >= 3
