-- uses: held_entries
SELECT principal, privilege, object_name, column_name,
       CASE WHEN bool_or(op = 'DENY') THEN 'DENY' ELSE 'ALLOW' END AS effect
FROM held_entries
GROUP BY ALL
