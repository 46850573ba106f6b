-- Successes with five or more recent failures since the success before.
WITH logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL
),
successes AS (
    SELECT *, lag(n, 1, 0) OVER (PARTITION BY user_id ORDER BY n) AS previous_n
    FROM logins
    WHERE status = 'SUCCESS'
)
SELECT s.user_id, s.seq AS success_seq, s.timestamp_ms AS success_time,
       arg_min(f.seq, f.n) AS first_seq, count(*) AS n_failures,
       coalesce(bool_or(f.ip = s.ip), false) AS same_ip
FROM successes s
JOIN logins f ON f.user_id = s.user_id AND f.n > s.previous_n AND f.n < s.n
WHERE f.status = 'FAIL' AND s.timestamp_ms::HUGEINT - f.timestamp_ms < 180000
GROUP BY s.user_id, s.seq, s.timestamp_ms
HAVING count(*) >= 5
