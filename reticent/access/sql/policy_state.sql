WITH latest AS (
    SELECT principal, privilege, object_name, column_name, op, seq, ts
    FROM policy_log
    WHERE op IN ('GRANT', 'DENY', 'REVOKE')
    QUALIFY row_number() OVER (PARTITION BY principal, privilege, object_name, column_name
                               ORDER BY ts DESC, seq DESC) = 1
)
SELECT * FROM latest l
WHERE op <> 'REVOKE'
  AND NOT EXISTS (SELECT 1 FROM policy_log d
                  WHERE d.op = 'DROP_OBJECT' AND d.object_name = l.object_name
                    AND (d.ts > l.ts OR d.ts = l.ts AND d.seq > l.seq))
