-- Alert lines and success lines.
WITH alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT 'ALERT' AS tag, last_seq AS seq,
       format('🚨 安全告警: 用户[{}] 连续3次登录失败，时间范围：{} - {}，建议：账户可能被恶意攻击，建议锁定',
              user_id, start_time, end_time) AS line
FROM alerts
UNION ALL
SELECT 'SUCCESS', seq, format('✅ 正常登录: 用户[{}] 在 {} 成功登录', coalesce(user_id, 'null'), timestamp_ms)
FROM login_events
WHERE status = 'SUCCESS'
