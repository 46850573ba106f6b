-- Three amounts above 10000 inside five minutes.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH triples AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           system_timestamp AS start_time, lead(system_timestamp, 2) OVER w AS end_time,
           amount + lead(amount) OVER w + lead(amount, 2) OVER w AS total_amount
    FROM transaction_events
    WHERE user_id IS NOT NULL AND amount > 10000 AND amount::VARCHAR NOT LIKE '%nan'
    WINDOW w AS (PARTITION BY user_id ORDER BY system_timestamp, seq)
    QUALIFY end_time::HUGEINT - start_time < 300000
)
SELECT user_id, '连续大额交易警告' AS alert_type, total_amount, 3 AS transaction_count,
       end_time AS alert_time, '基于处理时间检测' AS detection_method, first_seq, last_seq
FROM triples
