-- The SELECT privileges, with the principal's kind and the column's catalog entry.
-- uses: effective_privileges
SELECT principal, kind, effect, object_name, column_name, object_kind, attribute_name, is_sensitive
FROM effective_privileges
JOIN db_principals USING (principal)
JOIN object_columns USING (object_name, column_name)
WHERE privilege = 'SELECT'
