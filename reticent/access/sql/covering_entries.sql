-- Each target with each entry in force that covers it.
-- uses: targets, policy_state
SELECT t.*, e.principal AS holder, e.op, e.object_name AS entry_object,
       e.column_name AS entry_column
FROM targets t JOIN policy_state e
  ON e.privilege = t.privilege
 AND e.object_name IN (t.object_name, '*') AND e.column_name IN (t.column_name, '*')
