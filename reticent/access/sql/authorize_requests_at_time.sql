-- uses: named_targets, held_entry_periods
SELECT n.request_id, n.principal, n.ts,
       CASE WHEN bool_or(is_deny) THEN 'denied'
            WHEN bool_or(is_deny IS NULL) THEN 'no_grant' ELSE 'allowed' END AS decision
FROM named_targets n LEFT JOIN held_entry_periods h
  ON h.principal = n.principal AND h.privilege = n.privilege
 AND h.object_name = n.object_name AND h.column_name = n.column_name
 AND held_from <= n.ts AND n.ts < held_to
GROUP BY ALL
