-- Logins at or before the watermark of their delivery.
WITH watermarks AS (
    SELECT delivery_no,
           (SELECT max(timestamp_ms)::HUGEINT - 5000
            FROM login_events e WHERE e.delivery_no < d.delivery_no) AS watermark_ms
    FROM (SELECT DISTINCT delivery_no FROM login_events) d
)
SELECT seq, user_id, status, timestamp_ms, delivery_no, watermark_ms::BIGINT AS watermark_ms,
       try_cast(watermark_ms - timestamp_ms AS BIGINT) AS late_by_ms
FROM login_events JOIN watermarks USING (delivery_no)
WHERE timestamp_ms <= watermark_ms
