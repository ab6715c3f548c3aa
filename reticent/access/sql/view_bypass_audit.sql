-- uses: bypasses
SELECT * EXCLUDE (kind) FROM bypasses WHERE kind = 'user'
