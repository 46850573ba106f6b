-- Every login and transaction in its text form.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH printed AS (
    SELECT *,
           CASE WHEN amount::VARCHAR LIKE '%nan' THEN 'NaN'
                ELSE if(signbit(amount), '-', '') || if(isinf(amount), 'Infinity',
                        abs(amount)::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, 2)::VARCHAR) END AS money
    FROM transaction_events
)
SELECT 'LOGIN' AS tag, seq,
       printf($$LoginEvent{userId='%s', status='%s', timestamp=%d, ip='%s'}$$,
              coalesce(user_id, 'null'), coalesce(status, 'null'), timestamp_ms,
              coalesce(ip, 'null')) AS line
FROM login_events
UNION ALL
SELECT 'TRANSACTION', seq,
       printf($$TransactionEvent{userId='%s', amount=%s, type='%s', systemTime=%d}$$,
              coalesce(user_id, 'null'), money, coalesce(transaction_type, 'null'),
              system_timestamp)
FROM printed
