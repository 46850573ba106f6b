-- The matches of seven rules, chained per account while they lie under thirty minutes apart.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH seen (rule_name, length, bound, is_login, user_id, time, seq, fits) AS (
    SELECT rule.*, true, user_id, timestamp_ms, seq,
           status IS NOT DISTINCT FROM if(name = 'account_sharing', 'SUCCESS', 'FAIL') AS fits
    FROM login_events,
         (VALUES ('failure_run', 3, 300000), ('brute_force', 5, 180000),
                 ('account_sharing', 2, 30000)) rule (name, length, bound)
    WHERE fits OR name = 'failure_run'
    UNION ALL
    SELECT name, length, bound, false, user_id, system_timestamp, seq, true
    FROM transaction_events,
         (VALUES ('large_transactions', 3, 300000, 10000), ('quick_pair', 2, 60000, 5000),
                 ('high_frequency', 5, 1800000, 1000)) rule (name, length, bound, threshold)
    WHERE amount > threshold AND amount::VARCHAR NOT LIKE '%nan'
),
matches AS (
    SELECT rule_name, is_login, user_id, time AS start_time, max(time) OVER w AS end_time,
           list(seq) OVER w AS seqs
    FROM seen
    WINDOW w AS (PARTITION BY rule_name, user_id ORDER BY time, seq
                 ROWS BETWEEN CURRENT ROW AND length - 1 FOLLOWING)
    QUALIFY sum(fits::INTEGER) OVER w = length AND end_time::HUGEINT - start_time < bound
    UNION ALL
    SELECT 'suspicious_activity', true, user_id, timestamp_ms, inside.time, [seq, inside.seq]
    FROM (
        SELECT *, lead(if(starts_with(ip, '10.'), {'time': timestamp_ms, 'seq': seq}, NULL)
                       IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS inside
        FROM login_events
    )
    WHERE status = 'SUCCESS' AND inside.time::HUGEINT - timestamp_ms < 120000
),
marked AS (
    SELECT *, coalesce(start_time::HUGEINT - max(end_time) OVER (
               PARTITION BY user_id ORDER BY start_time
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) >= 1800000, true) AS opens
    FROM matches
    WHERE user_id IS NOT NULL
),
numbered AS (
    SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY start_time) AS case_no
    FROM marked
)
SELECT user_id, min(start_time) AS start_time, max(end_time) AS end_time,
       string_agg(DISTINCT rule_name, ',' ORDER BY rule_name) AS rule_names,
       count(DISTINCT seq) FILTER (is_login) AS n_logins,
       count(DISTINCT seq) FILTER (NOT is_login) AS n_transactions
FROM (SELECT *, unnest(seqs) AS seq FROM numbered)
GROUP BY user_id, case_no
