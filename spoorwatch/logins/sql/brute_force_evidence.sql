-- The events of the brute-force matches that can grow at neither end.
WITH failures AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL AND status = 'FAIL'
),
matches AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.timestamp_ms AS start_time, b.timestamp_ms AS end_time, b.n - a.n + 1 AS n_events,
           a.n AS first_n, b.n AS last_n
    FROM failures a
    JOIN failures b ON b.user_id = a.user_id AND b.n >= a.n + 4
    WHERE b.timestamp_ms::HUGEINT - a.timestamp_ms < 180000
),
longest AS (
    SELECT * FROM matches
    QUALIFY last_n = max(last_n) OVER (PARTITION BY user_id, first_n)
        AND first_n = min(first_n) OVER (PARTITION BY user_id, last_n)
)
SELECT m.user_id, first_seq, n_events, n - first_n + 1 AS event_no, seq, timestamp_ms, ip
FROM longest m
JOIN failures f ON f.user_id = m.user_id AND n BETWEEN first_n AND last_n
