-- uses: policy_state, holdings
SELECT g.principal, g.privilege, g.object_name, g.column_name,
       count(*) AS n_covering, min(other.principal) AS covered_by
FROM policy_state g
JOIN holdings h ON h.principal = g.principal
JOIN policy_state other ON other.principal = h.holder AND other.privilege = g.privilege
WHERE g.op = 'GRANT' AND other.op = 'GRANT' AND other.seq <> g.seq
  AND other.object_name IN (g.object_name, '*') AND other.column_name IN (g.column_name, '*')
GROUP BY ALL
