-- uses: effective_privileges, authorize_requests, request_touches
WITH used AS (
    SELECT * FROM request_touches
    WHERE request_id IN (SELECT request_id FROM authorize_requests WHERE decision = 'allowed')
)
SELECT principal, privilege, object_name, count(*) AS allowed_targets
FROM effective_privileges ANTI JOIN used USING (principal, privilege, object_name)
WHERE effect = 'ALLOW' AND principal IN (SELECT principal FROM db_principals WHERE kind = 'user')
GROUP BY ALL
