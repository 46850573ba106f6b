-- Alert counts for each run length and time bound.
WITH logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL
),
counted AS (
    SELECT *, count(*) FILTER (status = 'FAIL') OVER (PARTITION BY user_id ORDER BY n) AS failures
    FROM logins
),
settings AS (
    SELECT run_length, unnest([30000, 300000, 3600000, 86400000])::BIGINT AS within_ms
    FROM unnest([3, 4, 5]) lengths(run_length)
),
runs AS (
    SELECT a.user_id, run_length, b.timestamp_ms::HUGEINT - a.timestamp_ms AS span_ms
    FROM (SELECT *, unnest([3, 4, 5]) AS run_length FROM counted WHERE status = 'FAIL') a
    JOIN counted b ON b.user_id = a.user_id AND b.n = a.n + run_length - 1
    WHERE b.failures - a.failures = run_length - 1
)
SELECT s.run_length, within_ms, count(user_id) AS n_matches, count(DISTINCT user_id) AS n_accounts
FROM settings s
LEFT JOIN runs r ON r.run_length = s.run_length AND span_ms < within_ms
GROUP BY ALL
