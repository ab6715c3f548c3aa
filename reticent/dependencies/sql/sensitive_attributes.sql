SELECT DISTINCT attribute_name AS attr FROM object_columns
WHERE is_sensitive AND attribute_name IS NOT NULL
