-- Breadth first, separately for paths that are direct and paths that are not.
WITH RECURSIVE steps AS (
    SELECT DISTINCT [object_name, column_name] AS a, [s.source_object, s.source_column] AS b,
           coalesce(s.kind = 'direct', false) AS is_direct
    FROM (SELECT object_name, column_name, unnest(sources) AS s FROM object_columns)
    WHERE s.source_object IS NOT NULL AND s.source_column IS NOT NULL
), paths(a, b, is_direct, depth) USING KEY (a, b, is_direct) AS (
    SELECT a, b, is_direct, 1 FROM steps
    UNION ALL
    SELECT DISTINCT p.a, s.b, p.is_direct AND s.is_direct, p.depth + 1
    FROM paths p JOIN steps s ON s.a = p.b
    WHERE NOT EXISTS (SELECT 1 FROM recurring.paths seen
                      WHERE seen.a = p.a AND seen.b = s.b
                        AND seen.is_direct = (p.is_direct AND s.is_direct))
)
SELECT a[1] AS view_name, a[2] AS view_column, b[1] AS source_object, b[2] AS source_column,
       min(depth) AS depth, bool_or(is_direct) AS is_direct
FROM paths JOIN object_columns ON object_name = a[1] AND column_name = a[2]
WHERE object_kind = 'view' AND a <> b
GROUP BY ALL
