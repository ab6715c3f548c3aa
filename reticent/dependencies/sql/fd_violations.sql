-- uses: described_employees
WITH tests(rule_name, left_1, left_2, rhs) AS (
    SELECT 'grade', title, NULL, grade FROM described_employees
    UNION ALL SELECT 'bonus', dept_name, grade, bonus::VARCHAR FROM described_employees
    UNION ALL SELECT 'division', dept_name, NULL, division FROM described_employees
    UNION ALL SELECT 'salary', dept_name, title, salary::VARCHAR FROM described_employees
)
SELECT rule_name, left_1, left_2, count(*) AS n_rows, count(DISTINCT [rhs]) AS n_values
FROM tests
GROUP BY ALL
HAVING n_values > 1
