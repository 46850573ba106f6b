-- Per day, the views that reach the cart and payment in time.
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
),
views AS (
    SELECT v.entryid, v.seq AS view_seq, c.seq AS cart_seq, p.seq AS pay_seq,
           v.time_ms AS start_time, c.time_ms AS cart_time, p.time_ms AS end_time
    FROM (FROM visits WHERE event_name = 'product_view') v
    ASOF LEFT JOIN (FROM visits WHERE event_name = 'add_to_cart') c
        ON c.entryid = v.entryid AND c.n > v.n
    ASOF LEFT JOIN (FROM visits WHERE event_name = 'pay') p ON p.entryid = c.entryid AND p.n > c.n
)
SELECT epoch_ms(start_time)::DATE AS view_day, count(*) AS n_views,
       count(*) FILTER (cart_time - start_time < 1800000) AS n_carts,
       count(*) FILTER (end_time - start_time < 1800000) AS n_payments,
       count(DISTINCT entryid) FILTER (end_time - start_time < 1800000) AS n_paying_visits
FROM views
GROUP BY view_day
