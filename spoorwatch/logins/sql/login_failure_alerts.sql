-- Three straight failed logins inside five minutes.
WITH alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT user_id, '连续3次登录失败' AS message, '账户可能被恶意攻击，建议锁定' AS suggestion,
       start_time, end_time, first_seq, last_seq
FROM alerts
