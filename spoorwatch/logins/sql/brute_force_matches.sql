-- Every stretch of five or more failures inside three minutes.
WITH failures AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL AND status = 'FAIL'
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
       a.timestamp_ms AS start_time, b.timestamp_ms AS end_time, b.n - a.n + 1 AS n_events
FROM failures a
JOIN failures b ON b.user_id = a.user_id AND b.n >= a.n + 4
WHERE b.timestamp_ms::HUGEINT - a.timestamp_ms < 180000
