-- Match counts for each threshold and time bound.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH settings AS (
    SELECT threshold, unnest([300000, 1800000, 3600000, 86400000])::BIGINT AS within_ms
    FROM unnest([1000, 5000, 10000]) thresholds(threshold)
),
events AS (
    SELECT *, row_number() OVER (
               PARTITION BY threshold, within_ms, user_id ORDER BY system_timestamp, seq) AS n
    FROM transaction_events JOIN settings ON amount > threshold
    WHERE user_id IS NOT NULL AND amount::VARCHAR NOT LIKE '%nan'
),
starts AS (
    SELECT threshold, within_ms, user_id, a.n AS first_n, max(b.n) AS last_n, count(*) AS n_matches
    FROM events a JOIN events b USING (threshold, within_ms, user_id)
    WHERE b.n >= a.n + 4 AND b.system_timestamp::HUGEINT - a.system_timestamp < within_ms
    GROUP BY ALL
),
covered AS (
    SELECT threshold, within_ms, count(DISTINCT (user_id, n)) AS n_transactions
    FROM (SELECT *, unnest(generate_series(first_n, last_n)) AS n FROM starts)
    GROUP BY ALL
)
SELECT threshold, within_ms, coalesce(sum(n_matches), 0)::BIGINT AS n_matches,
       count(DISTINCT user_id) AS n_accounts, coalesce(max(n_transactions), 0) AS n_transactions,
       coalesce(max(last_n - first_n + 1), 0) AS longest_run
FROM settings
LEFT JOIN starts USING (threshold, within_ms)
LEFT JOIN covered USING (threshold, within_ms)
GROUP BY threshold, within_ms
