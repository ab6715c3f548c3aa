-- Breadth first: a pair is entered once, at the depth at which it is first reached.
-- uses: membership_state
WITH RECURSIVE reach(member_name, role_name, depth) USING KEY (member_name, role_name) AS (
    SELECT member_name, role_name, 1 FROM membership_state
    UNION ALL
    SELECT DISTINCT r.member_name, e.role_name, r.depth + 1
    FROM reach r JOIN membership_state e ON e.member_name = r.role_name
    WHERE NOT EXISTS (SELECT 1 FROM recurring.reach seen
                      WHERE seen.member_name = r.member_name AND seen.role_name = e.role_name)
)
SELECT * FROM reach WHERE member_name <> role_name
