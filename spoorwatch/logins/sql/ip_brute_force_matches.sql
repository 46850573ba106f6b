-- Stretches of failures from one address on several accounts.
WITH failures AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE ip IS NOT NULL AND status = 'FAIL'
)
SELECT a.ip, a.seq AS first_seq, b.seq AS last_seq,
       a.timestamp_ms AS start_time, b.timestamp_ms AS end_time, b.n - a.n + 1 AS n_events
FROM failures a
JOIN failures b ON b.ip = a.ip AND b.n >= a.n + 4
WHERE b.timestamp_ms::HUGEINT - a.timestamp_ms < 180000
  AND (SELECT count(DISTINCT user_id) FROM failures f
       WHERE f.ip = a.ip AND f.n BETWEEN a.n AND b.n) >= 2
