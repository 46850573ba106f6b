-- The events of an address's stretches of failures that can grow at neither end and hit two accounts.
WITH failures AS (
    SELECT *, row_number() OVER (PARTITION BY ip ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE ip IS NOT NULL AND status = 'FAIL'
),
longest AS (
    SELECT a.ip, a.seq AS first_seq, a.n AS first_n, b.n AS last_n
    FROM failures a
    JOIN failures b ON b.ip = a.ip AND b.n >= a.n + 4
    WHERE b.timestamp_ms::HUGEINT - a.timestamp_ms < 180000
    QUALIFY b.n = max(b.n) OVER (PARTITION BY a.ip, a.n)
        AND a.n = min(a.n) OVER (PARTITION BY a.ip, b.n)
)
SELECT m.ip, first_seq, last_n - first_n + 1 AS n_events,
       count(DISTINCT user_id) OVER (PARTITION BY first_seq) AS n_accounts,
       n - first_n + 1 AS event_no, seq, timestamp_ms, user_id
FROM longest m
JOIN failures f ON f.ip = m.ip AND n BETWEEN first_n AND last_n
QUALIFY n_accounts > 1
