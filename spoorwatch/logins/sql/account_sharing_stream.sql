-- A success and the next one inside thirty seconds, without late logins.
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
logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM timely
    WHERE user_id IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq,
       a.timestamp_ms AS start_time, b.timestamp_ms AS end_time,
       coalesce(a.ip != b.ip, false) AS ip_changed
FROM logins a
ASOF JOIN (FROM logins WHERE status = 'SUCCESS') b ON b.user_id = a.user_id AND b.n > a.n
WHERE a.status = 'SUCCESS' AND b.timestamp_ms::HUGEINT - a.timestamp_ms < 30000
