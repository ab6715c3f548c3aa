-- uses: membership_state, covering_entries
WITH RECURSIVE held(principal, holder, is_after) AS (
    SELECT principal, principal, unnest([false, true]) FROM db_principals
    UNION
    SELECT principal, role_name, is_after FROM held JOIN membership_state ON member_name = holder
    WHERE NOT (is_after AND member_name = 'roster_leads' AND role_name = 'roster_writers')
), allowed AS (
    SELECT principal, is_after, privilege, column_name
    FROM held JOIN covering_entries USING (holder)
    WHERE object_name = 'employees' GROUP BY ALL HAVING bool_and(op = 'GRANT')
), needed AS (
    SELECT greatest(count(*), 1) FROM object_columns WHERE object_name = 'employees'
)
SELECT principal, kind,
       count(*) FILTER (NOT is_after AND privilege = 'SELECT') = (FROM needed) AS select_before,
       count(*) FILTER (NOT is_after AND privilege = 'INSERT') = 1 AS insert_before,
       count(*) FILTER (is_after AND privilege = 'SELECT') = (FROM needed) AS select_after,
       count(*) FILTER (is_after AND privilege = 'INSERT') = 1 AS insert_after
FROM db_principals LEFT JOIN allowed USING (principal)
GROUP BY principal, kind
