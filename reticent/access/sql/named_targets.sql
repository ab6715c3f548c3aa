-- The distinct targets that each request names; one of nulls if a touch names none.
-- uses: request_touches, targets
SELECT DISTINCT r.request_id, r.principal, r.ts, t.*
FROM request_touches r LEFT JOIN targets t
  ON t.privilege = r.privilege AND t.object_name = r.object_name
 AND (t.column_name = r.column_name OR r.privilege = 'SELECT' AND r.column_name = '*')
