-- Each rule's flagged accounts against the decided verdicts.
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
failures AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM login_events
    WHERE user_id IS NOT NULL AND status = 'FAIL'
),
brute_force AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.timestamp_ms AS start_time, b.timestamp_ms AS end_time, b.n - a.n + 1 AS n_events
    FROM failures a
    JOIN failures b ON b.user_id = a.user_id AND b.n >= a.n + 4
    WHERE b.timestamp_ms::HUGEINT - a.timestamp_ms < 180000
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
),
flags AS (
    SELECT 'failure_run' AS rule_name, user_id FROM alerts
    UNION SELECT 'brute_force', user_id FROM brute_force
    UNION SELECT 'large_transactions', user_id FROM triples
    UNION SELECT 'quick_pair', user_id FROM pairs
),
counts AS (
    SELECT rule_name, count(*) FILTER (compromised) AS true_positives,
           count(*) FILTER (NOT compromised) AS false_positives,
           (SELECT count(*) FROM account_reviews WHERE compromised) AS positives,
           (SELECT count(*) FROM account_reviews WHERE NOT compromised) AS negatives
    FROM unnest(['failure_run', 'brute_force', 'large_transactions', 'quick_pair']) rules(rule_name)
    LEFT JOIN flags USING (rule_name)
    LEFT JOIN account_reviews USING (user_id)
    GROUP BY rule_name
)
SELECT rule_name, true_positives, false_positives,
       positives - true_positives AS false_negatives, negatives - false_positives AS true_negatives,
       true_positives / nullif(true_positives + false_positives, 0) AS rule_precision,
       true_positives / nullif(positives, 0) AS rule_recall
FROM counts
