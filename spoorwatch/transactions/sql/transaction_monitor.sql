-- The lines of three rules and the audit log.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH triples AS (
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
sizeable AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY system_timestamp, seq) AS n
    FROM transaction_events
    WHERE user_id IS NOT NULL AND amount > 1000 AND amount::VARCHAR NOT LIKE '%nan'
),
stretches AS (
    SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
           a.system_timestamp AS start_time, b.system_timestamp AS end_time, b.n - a.n + 1 AS n_events
    FROM sizeable a
    JOIN sizeable b ON b.user_id = a.user_id AND b.n >= a.n + 4
    WHERE b.system_timestamp::HUGEINT - a.system_timestamp < 1800000
),
entries AS (
    SELECT 'ALERT' AS tag, user_id, first_seq, last_seq, end_time, total_amount AS amount FROM triples
    UNION ALL BY NAME SELECT 'QUICK_PATTERN' AS tag, first_seq, last_seq, end_time FROM pairs
    UNION ALL BY NAME SELECT 'HIGH_FREQUENCY' AS tag, * FROM stretches
    UNION ALL BY NAME
    SELECT 'TRANSACTION' AS tag, seq AS first_seq, seq AS last_seq, system_timestamp AS end_time,
           user_id, amount, transaction_type
    FROM transaction_events
),
printed AS (
    SELECT *, strftime(epoch_ms(end_time % 86400000 + 86400000), '%H:%M:%S') AS clock,
           CASE WHEN amount::VARCHAR LIKE '%nan' THEN 'NaN'
                ELSE if(signbit(amount), '-', '') || if(isinf(amount), 'Infinity',
                        abs(amount)::VARCHAR::DECIMAL(38, 18)::DECIMAL(38, 2)::VARCHAR) END AS money
    FROM entries
)
SELECT tag, first_seq, last_seq, tag || '> ' || CASE tag
    WHEN 'ALERT' THEN format(
        '🚨 [{}] 可疑交易告警: 用户[{}] 连续大额交易警告，总金额:{}，交易次数:3，检测方式:基于处理时间检测',
        clock, user_id, money)
    WHEN 'QUICK_PATTERN' THEN format('⚡ [{}] 快速交易模式: 用户在1分钟内进行了2笔大额交易', clock)
    WHEN 'HIGH_FREQUENCY' THEN format('📊 [{}] 高频交易模式: 用户在30分钟内进行了{}笔交易', clock, n_events)
    ELSE format('💰 [{}] 交易事件: 用户[{}] 金额:{} 类型:{}',
                clock, coalesce(user_id, 'null'), money, coalesce(transaction_type, 'null'))
    END AS line
FROM printed
