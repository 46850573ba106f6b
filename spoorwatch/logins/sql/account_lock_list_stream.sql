-- One row per account with an alert among timely logins.
WITH watermarks AS (
    SELECT delivery_no,
           (SELECT max(timestamp_ms)::HUGEINT - 5000
            FROM login_events e WHERE e.delivery_no < d.delivery_no) AS watermark_ms
    FROM (SELECT DISTINCT delivery_no FROM login_events) d
),
timely AS (
    SELECT * FROM login_events JOIN watermarks USING (delivery_no)
    WHERE watermark_ms IS NULL OR timestamp_ms > watermark_ms
),
alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time,
           lead(ip, 2) OVER w AS last_ip
    FROM timely
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT user_id, count(*) AS n_alerts, min(end_time) AS first_alert_time,
       max(end_time) AS last_alert_time, last(last_ip ORDER BY end_time, last_seq) AS last_ip
FROM alerts
GROUP BY user_id
