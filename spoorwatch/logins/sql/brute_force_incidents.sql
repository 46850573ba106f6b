-- An incident starts at each match start that no earlier match reaches.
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
openings AS (
    SELECT DISTINCT user_id, first_n
    FROM matches m
    WHERE NOT EXISTS (FROM matches e
                      WHERE e.user_id = m.user_id AND e.first_n < m.first_n AND e.last_n >= m.first_n)
),
incidents AS (
    SELECT m.user_id, arg_min(first_seq, m.first_n) AS first_seq, arg_max(last_seq, last_n) AS last_seq,
           min(start_time) AS start_time, max(end_time) AS end_time,
           o.first_n, max(last_n) AS last_n, count(*) AS n_matches
    FROM matches m
    ASOF JOIN openings o ON o.user_id = m.user_id AND o.first_n <= m.first_n
    GROUP BY m.user_id, o.first_n
)
SELECT user_id, first_seq, last_seq, start_time, end_time,
       last_n - first_n + 1 AS n_failures, n_matches,
       (SELECT count(DISTINCT ip) FROM failures f
        WHERE f.user_id = i.user_id AND n BETWEEN first_n AND last_n) AS n_ips
FROM incidents i
