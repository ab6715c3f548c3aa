-- Each declared principal with itself and with every role that it reaches.
-- uses: role_closure
SELECT principal, kind, principal AS holder, 0 AS depth FROM db_principals
UNION ALL
SELECT principal, kind, role_name, depth FROM db_principals
JOIN role_closure ON member_name = principal
