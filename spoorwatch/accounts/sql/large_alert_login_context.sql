-- Large-transaction alerts with the last success and the last hour's failures.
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
SELECT a.user_id, first_seq, start_time, s.seq AS login_seq, s.ip AS login_ip,
       try_cast(start_time::HUGEINT - s.timestamp_ms AS BIGINT) AS login_age_ms,
       (SELECT count(*) FROM login_events f
        WHERE f.user_id = a.user_id AND f.status = 'FAIL'
          AND start_time::HUGEINT - f.timestamp_ms BETWEEN 0 AND 3599999) AS recent_failures
FROM triples a
LEFT JOIN login_events s
    ON s.user_id = a.user_id AND s.status = 'SUCCESS' AND s.timestamp_ms <= start_time
QUALIFY row_number() OVER (PARTITION BY first_seq ORDER BY s.timestamp_ms DESC, s.seq DESC) = 1
