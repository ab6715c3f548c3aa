-- uses: named_targets, effective_privileges
SELECT request_id, principal,
       CASE WHEN bool_or(effect = 'DENY') THEN 'denied'
            WHEN bool_or(effect IS NULL) THEN 'no_grant' ELSE 'allowed' END AS decision,
       count(*) FILTER (effect = 'DENY') AS denied_targets
FROM named_targets LEFT JOIN effective_privileges
    USING (principal, privilege, object_name, column_name)
GROUP BY ALL
