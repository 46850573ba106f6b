-- Each account's chain of locks, and what falls under each.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH RECURSIVE runs AS (
    SELECT user_id, lag(timestamp_ms, 2) OVER w AS start_time, timestamp_ms AS lock_time,
           seq AS lock_seq
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lag(status) OVER w = 'FAIL' AND lag(status, 2) OVER w = 'FAIL'
        AND lock_time::HUGEINT - start_time < 300000
),
chain AS (
    SELECT user_id, min({'time': lock_time, 'seq': lock_seq}) AS lock FROM runs GROUP BY user_id
    UNION ALL
    SELECT user_id, min({'time': lock_time, 'seq': lock_seq})
    FROM chain JOIN runs USING (user_id)
    WHERE start_time::HUGEINT - lock.time >= 1800000
    GROUP BY user_id
)
SELECT c.user_id, lock.seq AS lock_seq, lock.time AS lock_time, logins.*, payments.*, compromised
FROM chain c LEFT JOIN account_reviews USING (user_id),
LATERAL (
    SELECT count(*) AS n_logins, count(*) FILTER (status = 'SUCCESS') AS n_successes
    FROM login_events e
    WHERE e.user_id = c.user_id AND timestamp_ms::HUGEINT - c.lock.time < 1800000
      AND (timestamp_ms > c.lock.time OR timestamp_ms = c.lock.time AND e.seq > c.lock.seq)
) logins,
LATERAL (
    SELECT count(*) AS n_transactions,
           coalesce(sum(amount) FILTER (amount > 0 AND amount::VARCHAR NOT LIKE '%n%'), 0)
               AS blocked_amount
    FROM transaction_events t
    WHERE t.user_id = c.user_id AND system_timestamp::HUGEINT - c.lock.time BETWEEN 0 AND 1799999
) payments
