-- When each principal held each covering entry; an open period ends at infinity.
-- uses: membership_history, targets
WITH RECURSIVE held(principal, holder, since, until) AS (
    SELECT principal, principal, '-infinity'::TIMESTAMPTZ, 'infinity'::TIMESTAMPTZ
    FROM db_principals
    UNION
    SELECT principal, role_name, greatest(since, valid_from), least(until, valid_to)
    FROM held JOIN membership_history ON member_name = holder
    WHERE greatest(since, valid_from) < least(until, valid_to)
), replaced AS (
    SELECT *, lead(ts) OVER (PARTITION BY principal, privilege, object_name, column_name
                             ORDER BY ts, seq) AS replaced_at
    FROM policy_log WHERE op IN ('GRANT', 'DENY', 'REVOKE')
), entries AS (
    SELECT *, least('infinity'::TIMESTAMPTZ, replaced_at, (
                  SELECT min(d.ts) FROM policy_log d
                  WHERE d.op = 'DROP_OBJECT' AND d.object_name = e.object_name
                    AND (d.ts > e.ts OR d.ts = e.ts AND d.seq > e.seq))) AS ended_at
    FROM replaced e WHERE op <> 'REVOKE'
), covering AS MATERIALIZED (
    SELECT t.*, e.principal AS holder, e.op, e.ts, e.ended_at
    FROM targets t JOIN entries e
      ON e.privilege = t.privilege
     AND e.object_name IN (t.object_name, '*') AND e.column_name IN (t.column_name, '*')
)
SELECT principal, privilege, object_name, column_name, op = 'DENY' AS is_deny,
       greatest(since, ts) AS held_from, least(until, ended_at) AS held_to
FROM held JOIN covering USING (holder)
WHERE held_from < held_to
