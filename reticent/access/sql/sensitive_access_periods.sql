-- Judges access anew at every instant at which a relevant entry is gained or lost.
-- uses: held_entry_periods
WITH relevant AS (
    SELECT h.* FROM held_entry_periods h
    JOIN db_principals USING (principal) JOIN object_columns USING (object_name, column_name)
    WHERE kind = 'user' AND is_sensitive AND privilege = 'SELECT'
), instants AS (
    SELECT DISTINCT principal, object_name, column_name, unnest([held_from, held_to]) AS ts
    FROM relevant
), states AS (
    SELECT principal, object_name, column_name, ts,
           coalesce(NOT bool_or(is_deny) FILTER (held_from <= ts AND ts < held_to), false)
               AS can_read
    FROM instants JOIN relevant USING (principal, object_name, column_name)
    WHERE isfinite(ts)
    GROUP BY principal, object_name, column_name, ts
), switches AS (
    SELECT * FROM states
    QUALIFY can_read <> lag(can_read, 1, false)
        OVER (PARTITION BY principal, object_name, column_name ORDER BY ts)
)
SELECT principal, object_name, column_name, ts AS valid_from,
       lead(ts) OVER (PARTITION BY principal, object_name, column_name ORDER BY ts) AS valid_to
FROM switches
QUALIFY can_read
