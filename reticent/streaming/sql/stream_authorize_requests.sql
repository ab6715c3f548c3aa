-- uses: authorize_requests
SELECT request_id, ts, principal, decision
FROM authorize_requests JOIN (SELECT DISTINCT request_id, ts FROM access_requests)
    USING (request_id)
