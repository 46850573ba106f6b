-- A large deposit, the first later transfer, and the first withdrawal after that.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH events AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY system_timestamp, seq) AS n
    FROM transaction_events
    WHERE user_id IS NOT NULL
)
SELECT d.user_id, d.seq AS deposit_seq, t.seq AS transfer_seq, w.seq AS withdraw_seq,
       d.amount AS deposit_amount, w.system_timestamp - d.system_timestamp AS span_ms
FROM events d
ASOF JOIN (FROM events WHERE transaction_type = 'TRANSFER') t ON t.user_id = d.user_id AND t.n > d.n
ASOF JOIN (FROM events WHERE transaction_type = 'WITHDRAW') w ON w.user_id = t.user_id AND w.n > t.n
WHERE d.transaction_type = 'DEPOSIT' AND d.amount > 5000 AND d.amount::VARCHAR NOT LIKE '%nan'
  AND w.system_timestamp::HUGEINT - d.system_timestamp < 1800000
