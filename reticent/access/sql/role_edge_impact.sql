-- Works out the privileges again for every link and every user who holds the link's member.
-- uses: membership_state, holdings, covering_entries, effective_privileges
WITH RECURSIVE links AS (
    SELECT seq AS link, member_name, role_name FROM membership_state WHERE member_kind = 'role'
), affected AS (
    SELECT link, principal, role_name FROM links JOIN holdings ON holder = member_name
    WHERE kind = 'user'
), still_held(link, principal, holder) AS (
    SELECT link, principal, principal FROM affected
    UNION
    SELECT link, principal, role_name
    FROM still_held JOIN membership_state ON member_name = holder AND seq <> link
), allowed_after AS (
    SELECT link, principal, privilege, object_name, column_name
    FROM still_held JOIN covering_entries USING (holder)
    GROUP BY ALL HAVING bool_and(op = 'GRANT')
), allowed_before AS (
    SELECT link, principal, privilege, object_name, column_name
    FROM affected JOIN effective_privileges USING (principal) WHERE effect = 'ALLOW'
), outcomes AS (
    SELECT link, 'cut' AS outcome FROM (FROM affected EXCEPT FROM still_held)
    UNION ALL SELECT link, 'lost' FROM (FROM allowed_before EXCEPT FROM allowed_after)
    UNION ALL SELECT link, 'gained' FROM (FROM allowed_after EXCEPT FROM allowed_before)
)
SELECT member_name, role_name,
       count(*) FILTER (outcome = 'cut') AS users_cut_off,
       count(*) FILTER (outcome = 'lost') AS privileges_lost,
       count(*) FILTER (outcome = 'gained') AS privileges_gained
FROM links LEFT JOIN outcomes USING (link)
GROUP BY ALL
