-- Columns go by their place in a list; a one-column left side has the same place twice.
-- uses: described_employees
WITH facts AS (
    SELECT [dept_id::VARCHAR, dept_name, division, grade, title, salary::VARCHAR, bonus::VARCHAR]
        AS v
    FROM described_employees
), candidates AS (
    SELECT i, j, r, headers[r] AS rhs, if(i = j, headers[i], headers[i] || ',' || headers[j]) AS lhs
    FROM range(1, 6) a(i), range(1, 6) b(j), range(1, 8) c(r),
         (SELECT ['dept_id', 'dept_name', 'division', 'grade', 'title', 'salary', 'bonus']
             AS headers)
    WHERE i <= j AND r NOT IN (i, j)
), counted AS (
    SELECT i, j, r, v[i] AS left_1, v[j] AS left_2, v[r] AS shown, count(*) AS n
    FROM facts, candidates GROUP BY ALL
), grouped AS (
    SELECT i, j, r, sum(n) - max(n) AS odd_rows FROM counted GROUP BY i, j, r, left_1, left_2
), scores AS (
    SELECT i, j, r, lhs, rhs, count(odd_rows) AS n_groups,
           coalesce(sum(odd_rows), 0)::BIGINT AS rows_to_remove
    FROM candidates LEFT JOIN grouped USING (i, j, r) GROUP BY ALL
)
SELECT lhs, rhs, n_groups, rows_to_remove, rows_to_remove = 0 AS holds,
       rows_to_remove = 0 AND (i = j OR NOT EXISTS (
           SELECT 1 FROM scores part
           WHERE part.r = s.r AND part.i = part.j AND part.i IN (s.i, s.j)
           AND part.rows_to_remove = 0
       )) AS is_minimal
FROM scores s
