-- Large transactions inside thirty minutes after a lock alert.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT user_id, last_seq AS alert_seq, seq AS transaction_seq, amount,
       system_timestamp - end_time AS gap_ms
FROM alerts JOIN transaction_events USING (user_id)
WHERE amount > 10000 AND amount::VARCHAR NOT LIKE '%nan'
  AND system_timestamp::HUGEINT - end_time BETWEEN 1 AND 1799999
