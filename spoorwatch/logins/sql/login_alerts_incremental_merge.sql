-- Alerts recomputed in full after each delivery, and the deliveries between which they stood.
WITH deliveries AS (
    SELECT DISTINCT delivery_no AS as_of FROM login_events
),
delivered AS (
    SELECT * FROM login_events JOIN deliveries ON delivery_no <= as_of
),
alerts AS (
    SELECT user_id, as_of, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time,
           lead(seq) OVER w AS second_seq
    FROM delivered
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id, as_of ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
),
lives AS (
    SELECT user_id, first_seq, second_seq, last_seq AS third_seq,
           min(as_of) AS added_in, max(as_of) AS last_stood
    FROM alerts
    GROUP BY ALL
)
SELECT * EXCLUDE (last_stood),
       (SELECT min(as_of) FROM deliveries WHERE as_of > last_stood) AS withdrawn_in
FROM lives
