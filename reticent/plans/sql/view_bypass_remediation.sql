-- uses: view_bypass_audit, held_entries
SELECT h.holder AS principal, b.view_name, h.entry_column AS column_name,
       count(DISTINCT b.principal) AS users_exposed
FROM view_bypass_audit b JOIN held_entries h
  ON h.principal = b.principal AND h.object_name = b.view_name AND h.column_name = b.view_column
WHERE b.is_direct AND h.privilege = 'SELECT' AND h.op = 'GRANT' AND h.entry_object <> '*'
GROUP BY ALL
