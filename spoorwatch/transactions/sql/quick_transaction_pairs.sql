-- Two amounts above 5000 inside one minute.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
SELECT user_id, seq AS first_seq, lead(seq) OVER w AS last_seq,
       system_timestamp AS start_time, lead(system_timestamp) OVER w AS end_time,
       amount AS first_amount, lead(amount) OVER w AS last_amount
FROM transaction_events
WHERE user_id IS NOT NULL AND amount > 5000 AND amount::VARCHAR NOT LIKE '%nan'
WINDOW w AS (PARTITION BY user_id ORDER BY system_timestamp, seq)
QUALIFY end_time::HUGEINT - start_time < 60000
