-- A success and the next one inside thirty seconds, from another address.
WITH logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
       a.timestamp_ms AS start_time, b.timestamp_ms AS end_time,
       a.ip AS first_ip, b.ip AS last_ip
FROM logins a
ASOF JOIN (FROM logins WHERE status = 'SUCCESS') b ON b.user_id = a.user_id AND b.n > a.n
WHERE a.status = 'SUCCESS' AND b.timestamp_ms::HUGEINT - a.timestamp_ms < 30000 AND a.ip != b.ip
