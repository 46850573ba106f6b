-- Three straight failures per account and subnet.
WITH addressed AS (
    SELECT *, regexp_replace(ip, '\.[0-9]+$', '') AS subnet
    FROM login_events
    WHERE regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}')
),
alerts AS (
    SELECT user_id, subnet, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM addressed
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, subnet ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT * FROM alerts
