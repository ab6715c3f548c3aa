-- Each request once, with the sorted list of the attributes that it asks for.
-- uses: named_targets
SELECT request_id, principal, ts, list_sort(list_distinct(list(attribute_name))) AS asked
FROM named_targets n LEFT JOIN object_columns c
  ON n.privilege = 'SELECT' AND c.object_name = n.object_name AND c.column_name = n.column_name
GROUP BY ALL
