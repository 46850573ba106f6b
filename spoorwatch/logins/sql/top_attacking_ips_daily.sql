-- The ten addresses per day that completed alerts on the most accounts.
WITH alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time,
           lead(ip, 2) OVER w AS last_ip
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
),
daily AS (
    SELECT DATE '1970-01-01' + try_cast(floor(end_time / 86400000) AS INT) AS alert_day,
           last_ip AS ip, count(DISTINCT user_id) AS n_accounts, count(*) AS n_alerts
    FROM alerts
    WHERE last_ip IS NOT NULL
    GROUP BY ALL
)
SELECT alert_day,
       row_number() OVER (
           PARTITION BY alert_day ORDER BY n_accounts DESC, n_alerts DESC, ip)::INT AS place,
       ip, n_accounts, n_alerts
FROM daily
QUALIFY place <= 10
