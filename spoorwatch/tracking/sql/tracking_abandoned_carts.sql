-- Cart additions without a payment in the thirty minutes that follow.
WITH timed AS (
    SELECT DISTINCT seq, entryid, event_name,
           CASE WHEN regexp_full_match(log_time, '\d{13}') THEN log_time::BIGINT
                WHEN regexp_full_match(log_time, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3}')
                THEN epoch_ms(try_strptime(log_time, '%Y-%m-%d %H:%M:%S.%g')) END AS time_ms
    FROM tracking_events
),
visits AS (
    SELECT *, row_number() OVER (PARTITION BY entryid ORDER BY time_ms, seq) AS n
    FROM timed
    WHERE entryid IS NOT NULL AND time_ms IS NOT NULL AND event_name IS NOT NULL
)
SELECT entryid, seq AS cart_seq, time_ms AS cart_time
FROM visits c
WHERE event_name = 'add_to_cart' AND time_ms + 1800000 <= (SELECT max(time_ms) FROM visits)
  AND NOT EXISTS (FROM visits p
                  WHERE p.entryid = c.entryid AND p.event_name = 'pay'
                    AND p.n > c.n AND p.time_ms - c.time_ms < 1800000)
