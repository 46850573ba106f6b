-- Walks each account's alerts from one notification to the next.
WITH RECURSIVE alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY end_time, last_seq) AS n,
           count(*) OVER (PARTITION BY user_id) AS n_alerts
    FROM alerts
),
sent AS (
    SELECT user_id, n, end_time FROM ordered WHERE n = 1
    UNION ALL
    SELECT a.user_id, min(a.n), min(a.end_time)
    FROM sent s
    JOIN ordered a ON a.user_id = s.user_id AND a.end_time::HUGEINT - s.end_time >= 300000
    GROUP BY a.user_id
)
SELECT user_id, last_seq, end_time,
       coalesce(lead(n) OVER (PARTITION BY user_id ORDER BY n) - 1, n_alerts) - n AS n_suppressed
FROM sent JOIN ordered USING (user_id, n, end_time)
