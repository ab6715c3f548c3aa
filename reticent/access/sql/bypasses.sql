-- Each principal, readable view column and source of it that is denied to the principal.
-- uses: column_access, view_lineage_closure
SELECT v.principal, v.kind, l.view_name, l.view_column, l.source_object, l.source_column,
       l.is_direct
FROM view_lineage_closure l
JOIN column_access v ON v.object_name = l.view_name AND v.column_name = l.view_column
JOIN column_access s ON s.object_name = l.source_object AND s.column_name = l.source_column
WHERE s.principal = v.principal AND v.effect = 'ALLOW' AND s.effect = 'DENY'
