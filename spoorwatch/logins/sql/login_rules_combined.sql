-- The matches of the four standard login rules.
WITH alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
),
logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL
),
failures AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL AND status = 'FAIL'
),
suspicious AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.timestamp_ms AS start_time, b.timestamp_ms AS end_time
    FROM logins a
    ASOF JOIN (FROM logins WHERE starts_with(ip, '10.')) b ON b.user_id = a.user_id AND b.n > a.n
    WHERE a.status = 'SUCCESS' AND b.timestamp_ms::HUGEINT - a.timestamp_ms < 120000
),
brute_force AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.timestamp_ms AS start_time, b.timestamp_ms AS end_time, b.n - a.n + 1 AS n_events
    FROM failures a
    JOIN failures b ON b.user_id = a.user_id AND b.n >= a.n + 4
    WHERE b.timestamp_ms::HUGEINT - a.timestamp_ms < 180000
),
sharing AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.timestamp_ms AS start_time, b.timestamp_ms AS end_time
    FROM logins a
    ASOF JOIN (FROM logins WHERE status = 'SUCCESS') b ON b.user_id = a.user_id AND b.n > a.n
    WHERE a.status = 'SUCCESS' AND b.timestamp_ms::HUGEINT - a.timestamp_ms < 30000
)
SELECT 'failure_run' AS rule_name, *, 3::BIGINT AS n_events FROM alerts
UNION ALL SELECT 'suspicious_activity', *, 2 FROM suspicious
UNION ALL SELECT 'brute_force', * FROM brute_force
UNION ALL SELECT 'account_sharing', *, 2 FROM sharing
