-- uses: column_access
WITH links AS (
    SELECT DISTINCT object_name, attribute_name,
           bool_or(coalesce(attribute_name = 'full_name', false)) OVER whole AS has_name,
           bool_or(coalesce(is_sensitive, false)) OVER whole AS has_secret
    FROM object_columns WHERE object_kind = 'view'
    WINDOW whole AS (PARTITION BY object_name)
), pairs AS (
    SELECT n.object_name AS name_view, s.object_name AS secret_view,
           attribute_name AS link_attribute
    FROM links n JOIN links s USING (attribute_name)
    WHERE n.has_name AND NOT n.has_secret AND s.has_secret AND NOT s.has_name
), readable AS (
    SELECT principal, object_name, list(attribute_name) AS attributes,
           bool_or(is_sensitive) AS secret
    FROM column_access WHERE kind = 'user' AND effect = 'ALLOW' AND object_kind = 'view'
    GROUP BY ALL
)
SELECT name_view, secret_view, link_attribute, count(s.principal) AS n_users
FROM pairs
LEFT JOIN readable n ON n.object_name = name_view
 AND list_has_all(n.attributes, ['full_name', link_attribute])
LEFT JOIN readable s ON s.object_name = secret_view AND s.principal = n.principal
 AND s.secret AND list_contains(s.attributes, link_attribute)
GROUP BY ALL
