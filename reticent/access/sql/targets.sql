-- Everything that can be allowed or denied.
SELECT 'SELECT' AS privilege, object_name, column_name FROM object_columns
UNION SELECT unnest(['INSERT', 'UPDATE', 'DELETE']), object_name, '*' FROM object_columns
UNION SELECT 'CREATE VIEW', '*', '*'
