-- uses: held_entries
SELECT g.holder AS granted_to, d.holder AS denied_to, privilege, object_name,
       count(DISTINCT principal) AS n_users, count(DISTINCT column_name) AS n_targets
FROM held_entries g JOIN held_entries d USING (principal, kind, privilege, object_name, column_name)
WHERE kind = 'user' AND g.op = 'GRANT' AND d.op = 'DENY'
GROUP BY ALL
