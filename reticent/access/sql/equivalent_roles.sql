-- uses: effective_privileges
WITH profiles AS (
    SELECT principal, list_sort(list([privilege, object_name, column_name, effect])) AS profile
    FROM effective_privileges JOIN db_principals USING (principal)
    WHERE kind = 'role' GROUP BY principal
)
SELECT principal AS role_name,
       min(principal) OVER (PARTITION BY profile) AS group_name,
       count(*) OVER (PARTITION BY profile) AS group_size,
       len(profile) AS n_targets
FROM profiles
QUALIFY group_size > 1
