-- uses: column_access, held_entries
SELECT principal, object_name, column_name, effect,
       first(holder ORDER BY depth, holder) AS origin,
       min(depth) AS depth,
       count(DISTINCT holder) AS n_origins
FROM column_access JOIN held_entries USING (principal, kind, object_name, column_name)
WHERE kind = 'user' AND is_sensitive AND privilege = 'SELECT' AND (op = 'DENY') = (effect = 'DENY')
GROUP BY ALL
