-- uses: column_access, view_lineage_closure
WITH through_views AS (
    SELECT DISTINCT principal, source_object AS object_name, source_column AS column_name,
           true AS has_view
    FROM column_access a
    JOIN view_lineage_closure l ON l.view_name = a.object_name AND l.view_column = a.column_name
    WHERE kind = 'user' AND effect = 'ALLOW' AND is_direct
), readers AS (
    SELECT object_name, column_name, coalesce(effect, 'NONE') AS effect, has_view
    FROM (FROM column_access WHERE kind = 'user')
    FULL JOIN through_views USING (principal, object_name, column_name)
)
SELECT object_name, column_name,
       count(*) FILTER (effect = 'ALLOW') AS direct_readers,
       count(*) FILTER (effect = 'DENY') AS denied_users,
       count(*) FILTER (has_view AND effect <> 'ALLOW') AS view_only_readers,
       count(*) FILTER (has_view AND effect = 'DENY') AS bypassing_users
FROM object_columns LEFT JOIN readers USING (object_name, column_name)
WHERE is_sensitive AND object_kind <> 'view'
GROUP BY ALL
