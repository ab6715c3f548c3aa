WITH instants AS (
    SELECT member_name, role_name, ts, arg_max(op, seq) AS op
    FROM membership_log
    WHERE op IN ('ADD', 'DROP')
      AND member_name IN (SELECT principal FROM db_principals)
      AND role_name IN (SELECT principal FROM db_principals WHERE kind = 'role')
    GROUP BY ALL
), switches AS (
    SELECT * FROM instants
    QUALIFY op <> lag(op, 1, 'DROP') OVER (PARTITION BY member_name, role_name ORDER BY ts)
)
SELECT member_name, role_name, ts AS valid_from,
       lead(ts) OVER (PARTITION BY member_name, role_name ORDER BY ts) AS valid_to
FROM switches
QUALIFY op = 'ADD'
