-- uses: held_entry_periods
SELECT c.change_id, c.principal, c.op,
       CASE WHEN bool_or(is_deny) THEN 'denied'
            WHEN count(is_deny) > 0 THEN 'accepted' ELSE 'no_grant' END AS decision
FROM employee_changes c LEFT JOIN held_entry_periods h
  ON h.principal = c.principal AND h.privilege = c.op AND h.object_name = 'employees'
 AND h.privilege IN ('INSERT', 'UPDATE', 'DELETE') AND held_from <= c.ts AND c.ts < held_to
GROUP BY ALL
