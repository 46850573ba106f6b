-- Every stretch of five or more amounts above 1000 inside thirty minutes.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH sizeable AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY system_timestamp, seq) AS n
    FROM transaction_events
    WHERE user_id IS NOT NULL AND amount > 1000 AND amount::VARCHAR NOT LIKE '%nan'
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
       a.system_timestamp AS start_time, b.system_timestamp AS end_time, b.n - a.n + 1 AS n_events
FROM sizeable a
JOIN sizeable b ON b.user_id = a.user_id AND b.n >= a.n + 4
WHERE b.system_timestamp::HUGEINT - a.system_timestamp < 1800000
