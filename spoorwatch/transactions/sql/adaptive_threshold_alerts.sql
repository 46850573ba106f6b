-- Three amounts above the 90th percentile of the account's history.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH learned AS (
    SELECT user_id, list(amount ORDER BY amount)[ceil(9 * count(*) / 10)::INT] AS percentile
    FROM transaction_events
    WHERE system_timestamp < 1741305600000 AND amount > 0 AND isfinite(amount)
    GROUP BY user_id
    HAVING count(*) >= 10
),
recent AS (
    SELECT *, coalesce(percentile, 10000) AS threshold
    FROM transaction_events LEFT JOIN learned USING (user_id)
    WHERE system_timestamp >= 1741305600000
),
triples AS (
    SELECT user_id, threshold, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           system_timestamp AS start_time, lead(system_timestamp, 2) OVER w AS end_time,
           amount + lead(amount) OVER w + lead(amount, 2) OVER w AS total_amount
    FROM recent
    WHERE user_id IS NOT NULL AND amount > threshold AND amount::VARCHAR NOT LIKE '%nan'
    WINDOW w AS (PARTITION BY user_id ORDER BY system_timestamp, seq)
    QUALIFY end_time::HUGEINT - start_time < 300000
)
SELECT user_id, threshold, first_seq, last_seq, total_amount FROM triples
