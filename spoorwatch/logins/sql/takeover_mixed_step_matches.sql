-- Two straight failures, the first later success, then at once an inside address.
WITH logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS second_seq, c.seq AS success_seq, d.seq AS last_seq,
       a.timestamp_ms AS start_time, d.timestamp_ms AS end_time
FROM logins a
JOIN logins b ON b.user_id = a.user_id AND b.n = a.n + 1
ASOF JOIN (FROM logins WHERE status = 'SUCCESS') c ON c.user_id = b.user_id AND c.n > b.n
JOIN logins d ON d.user_id = c.user_id AND d.n = c.n + 1
WHERE a.status = 'FAIL' AND b.status = 'FAIL' AND starts_with(d.ip, '10.')
  AND d.timestamp_ms::HUGEINT - a.timestamp_ms < 300000
