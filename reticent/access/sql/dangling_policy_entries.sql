-- uses: policy_state
SELECT * FROM (
    SELECT principal, privilege, object_name, column_name, op,
           CASE WHEN principal NOT IN (SELECT principal FROM db_principals) THEN 'unknown_principal'
                WHEN object_name <> '*'
                 AND object_name NOT IN (SELECT object_name FROM object_columns)
                     THEN 'unknown_object'
                WHEN column_name <> '*' AND NOT EXISTS (
                    SELECT 1 FROM object_columns c
                    WHERE c.column_name = e.column_name AND e.object_name IN (c.object_name, '*')
                ) THEN 'unknown_column' END AS problem
    FROM policy_state e
)
WHERE problem IS NOT NULL
