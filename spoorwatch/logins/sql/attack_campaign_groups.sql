-- Each alerted account with the least account that it is connected to.
WITH RECURSIVE alerts AS (
    SELECT user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time,
           [ip, lead(ip) OVER w, lead(ip, 2) OVER w] AS ips
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
),
uses AS (
    SELECT DISTINCT user_id, unnest(ips) AS ip FROM alerts
),
links AS (
    SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY ip) AS other
    FROM uses
    WHERE ip IS NOT NULL
),
reaches AS (
    SELECT DISTINCT user_id, user_id AS origin FROM uses
    UNION
    SELECT other, origin
    FROM reaches JOIN (FROM links UNION SELECT other, user_id FROM links) USING (user_id)
    WHERE origin < other
),
members AS (
    SELECT user_id, min(origin) AS campaign_id FROM reaches GROUP BY user_id
),
sizes AS (
    SELECT campaign_id, count(DISTINCT user_id) AS n_accounts, count(DISTINCT ip) AS n_ips
    FROM members JOIN uses USING (user_id)
    GROUP BY campaign_id
)
SELECT user_id, campaign_id, n_accounts, n_ips FROM members JOIN sizes USING (campaign_id)
