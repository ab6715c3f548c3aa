-- HMAC-SHA256 spelled out: the key, filled up to 64 bytes, is combined with two pad bytes.
WITH key_bytes AS (
    SELECT i, greatest(unicode(substr('not-a-real-secret', i, 1)), 0) AS byte FROM range(1, 65) r(i)
), pads AS (
    SELECT unhex(string_agg(printf('%02x', xor(byte, 54)), '' ORDER BY i)) AS inner_pad,
           unhex(string_agg(printf('%02x', xor(byte, 92)), '' ORDER BY i)) AS outer_pad
    FROM key_bytes
)
SELECT emp_id,
       sha256(outer_pad || unhex(sha256(inner_pad || encode('name:0:' || emp_id))))
           AS name_public_id,
       sha256(outer_pad || unhex(sha256(inner_pad || encode('salary:0:' || emp_id))))
           AS salary_public_id
FROM employees, pads
