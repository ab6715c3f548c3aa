SELECT member_name, role_name, m.kind AS member_kind, seq, ts
FROM membership_log
JOIN db_principals m ON m.principal = member_name
JOIN db_principals r ON r.principal = role_name AND r.kind = 'role'
WHERE op IN ('ADD', 'DROP')
QUALIFY row_number() OVER (PARTITION BY member_name, role_name ORDER BY ts DESC, seq DESC) = 1
    AND op = 'ADD'
