-- uses: declared_dependencies, sensitive_attributes, policy_state
WITH RECURSIVE growing(view_name, shown, known) AS (
    SELECT object_name, list_distinct(list(attribute_name)), list_distinct(list(attribute_name))
    FROM object_columns GROUP BY object_name HAVING bool_or(object_kind = 'view')
    UNION ALL
    SELECT view_name, shown, known || list(DISTINCT rhs)
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN declared_dependencies ON lhs[1] = attr
    WHERE list_has_all(known, lhs) AND NOT list_contains(known, rhs)
    GROUP BY view_name, shown, known
), rejected AS (
    SELECT DISTINCT view_name, shown
    FROM (SELECT *, unnest(known) AS attr FROM growing) JOIN sensitive_attributes USING (attr)
    WHERE NOT list_contains(shown, attr)
), reads AS (
    SELECT principal, object_name, column_name FROM policy_state
    WHERE op = 'GRANT' AND privilege = 'SELECT'
), chain AS (
    SELECT principal, object_name FROM reads JOIN rejected ON view_name = object_name
    UNION
    SELECT r.principal, d.object_name
    FROM reads r JOIN rejected ON view_name = r.object_name
    JOIN declared_dependencies d ON list_has_all(shown, lhs) AND NOT list_contains(shown, rhs)
)
SELECT *, if(object_name IN (SELECT view_name FROM rejected), 'view', 'link') AS cause
FROM reads SEMI JOIN chain USING (principal, object_name)
