-- uses: stream_authorize_requests
SELECT principal, time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, count(*) AS n_requests,
       count(*) FILTER (decision = 'denied') AS n_denied,
       count(*) FILTER (decision = 'no_grant') AS n_no_grant
FROM stream_authorize_requests
WHERE principal IS NOT NULL
GROUP BY ALL
HAVING n_denied + n_no_grant >= 5
