-- uses: membership_state
WITH RECURSIVE reaches(a, b) AS (
    SELECT member_name, role_name FROM membership_state
    UNION
    SELECT a, role_name FROM reaches JOIN membership_state ON member_name = b
)
SELECT there.a AS role_name, min(there.b) AS cycle_name, count(*) AS cycle_size
FROM reaches there JOIN reaches back ON back.a = there.b AND back.b = there.a
GROUP BY ALL
