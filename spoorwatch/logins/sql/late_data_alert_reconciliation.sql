-- Alerts over all logins against alerts over timely ones.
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
both_views AS (
    SELECT 'missed' AS if_alone, user_id, status, timestamp_ms, seq FROM login_events
    UNION ALL SELECT 'spurious', user_id, status, timestamp_ms, seq FROM timely
),
alerts AS (
    SELECT user_id, if_alone, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time,
           lead(seq) OVER w AS second_seq
    FROM both_views
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, if_alone ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT user_id, first_seq, second_seq, last_seq AS third_seq,
       if(count(*) = 2, 'confirmed', min(if_alone)) AS verdict
FROM alerts
GROUP BY user_id, first_seq, second_seq, last_seq
