-- uses: held_entry_periods, effective_privileges
WITH earlier AS (
    SELECT principal, privilege, object_name, column_name,
           CASE WHEN bool_or(is_deny) THEN 'DENY' ELSE 'ALLOW' END AS effect
    FROM held_entry_periods
    WHERE held_from <= TIMESTAMPTZ '2025-04-01 00:00:00+00'
      AND held_to > TIMESTAMPTZ '2025-04-01 00:00:00+00'
    GROUP BY ALL
), compared AS (
    SELECT principal, privilege, object_name, column_name,
           coalesce(earlier.effect, 'NONE') AS was, coalesce(later.effect, 'NONE') AS is_now
    FROM earlier FULL JOIN effective_privileges later
    USING (principal, privilege, object_name, column_name)
)
SELECT principal, privilege, object_name, column_name,
       if(is_now = 'ALLOW', 'gained', 'lost') AS change_kind,
       if(is_now = 'ALLOW', was, is_now) AS other_effect
FROM compared
WHERE (was = 'ALLOW') <> (is_now = 'ALLOW')
