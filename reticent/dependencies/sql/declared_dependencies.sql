-- Each column that declares a dependency, with its two sides.
SELECT object_name, column_name, list_distinct(determined_by) AS lhs, attribute_name AS rhs
FROM object_columns
WHERE attribute_name IS NOT NULL AND len(list_distinct(determined_by)) > 0
