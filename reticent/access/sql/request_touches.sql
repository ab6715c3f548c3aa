-- The distinct touches of each request; one of nulls for a request without any.
SELECT DISTINCT request_id, principal, ts, touch.privilege, touch.object_name, touch.column_name
FROM (SELECT request_id, principal, ts,
             unnest(CASE WHEN len(touches) > 0 THEN touches ELSE [NULL] END) AS touch
      FROM access_requests)
