-- uses: authorize_requests_at_time, named_targets, view_lineage_closure, held_entry_periods
SELECT n.request_id, l.source_object, l.source_column, n.principal, n.ts,
       min(l.view_name) AS view_name
FROM named_targets n
JOIN authorize_requests_at_time a ON a.request_id = n.request_id AND a.decision = 'allowed'
JOIN view_lineage_closure l ON l.view_name = n.object_name AND l.view_column = n.column_name
JOIN held_entry_periods h
  ON h.principal = n.principal AND h.privilege = n.privilege
 AND h.object_name = l.source_object AND h.column_name = l.source_column
WHERE n.privilege = 'SELECT' AND l.is_direct AND h.is_deny AND held_from <= n.ts AND n.ts < held_to
GROUP BY ALL
