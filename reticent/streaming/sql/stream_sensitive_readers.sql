-- uses: column_access
SELECT principal, object_name, column_name FROM column_access
WHERE kind = 'user' AND effect = 'ALLOW' AND is_sensitive
