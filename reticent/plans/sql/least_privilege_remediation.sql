-- uses: policy_state, held_entries, named_targets, authorize_requests, holdings
WITH used AS (
    SELECT DISTINCT holder, privilege, entry_object, entry_column
    FROM named_targets JOIN authorize_requests USING (request_id, principal)
    JOIN held_entries USING (principal, privilege, object_name, column_name)
    WHERE decision = 'allowed'
), losing AS (
    SELECT holder AS principal, privilege, entry_object AS object_name,
           entry_column AS column_name, count(DISTINCT h.principal) AS users_losing
    FROM (
        SELECT h.* FROM held_entries h
        LEFT JOIN used u USING (holder, privilege, entry_object, entry_column)
        WHERE kind = 'user'
        QUALIFY NOT bool_or(op = 'DENY' OR u.holder IS NOT NULL)
            OVER (PARTITION BY principal, h.privilege, object_name, column_name)
    ) h
    GROUP BY ALL
)
SELECT principal, privilege, object_name, column_name,
       (SELECT count(*) FROM holdings WHERE holder = e.principal AND kind = 'user') AS users_holding,
       coalesce(users_losing, 0) AS users_losing
FROM policy_state e LEFT JOIN losing USING (principal, privilege, object_name, column_name)
WHERE op = 'GRANT' AND (principal, privilege, object_name, column_name) NOT IN (FROM used)
