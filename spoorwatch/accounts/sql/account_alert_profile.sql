-- Activity and rule hits per account.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
),
logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL
),
switches AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.timestamp_ms AS start_time, b.timestamp_ms AS end_time
    FROM logins a
    ASOF JOIN (FROM logins WHERE status = 'SUCCESS') b ON b.user_id = a.user_id AND b.n > a.n
    WHERE a.status = 'SUCCESS' AND b.timestamp_ms::HUGEINT - a.timestamp_ms < 30000
      AND a.ip != b.ip
),
triples AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           system_timestamp AS start_time, lead(system_timestamp, 2) OVER w AS end_time,
           amount + lead(amount) OVER w + lead(amount, 2) OVER w AS total_amount
    FROM transaction_events
    WHERE user_id IS NOT NULL AND amount > 10000 AND amount::VARCHAR NOT LIKE '%nan'
    WINDOW w AS (PARTITION BY user_id ORDER BY system_timestamp, seq)
    QUALIFY end_time::HUGEINT - start_time < 300000
),
pairs AS (
    SELECT user_id, seq AS first_seq, lead(seq) OVER w AS last_seq,
           system_timestamp AS start_time, lead(system_timestamp) OVER w AS end_time,
           amount AS first_amount, lead(amount) OVER w AS last_amount
    FROM transaction_events
    WHERE user_id IS NOT NULL AND amount > 5000 AND amount::VARCHAR NOT LIKE '%nan'
    WINDOW w AS (PARTITION BY user_id ORDER BY system_timestamp, seq)
    QUALIFY end_time::HUGEINT - start_time < 60000
)
SELECT user_id,
       (SELECT count(*) FROM login_events WHERE user_id = a.user_id) AS n_logins,
       (SELECT count(*) FROM transaction_events WHERE user_id = a.user_id) AS n_transactions,
       (SELECT count(*) FROM alerts WHERE user_id = a.user_id) AS failure_alerts,
       (SELECT count(*) FROM switches WHERE user_id = a.user_id) AS ip_switches,
       (SELECT count(*) FROM triples WHERE user_id = a.user_id) AS large_alerts,
       (SELECT count(*) FROM pairs WHERE user_id = a.user_id) AS quick_pairs
FROM (SELECT user_id FROM login_events UNION SELECT user_id FROM transaction_events) a
WHERE user_id IS NOT NULL
