-- A breadth-first search from the confirmed takeovers.
WITH RECURSIVE uses AS (
    SELECT DISTINCT user_id, ip FROM login_events WHERE status = 'SUCCESS' AND user_id IS NOT NULL
),
reached(user_id, hops, nearest_source) USING KEY (user_id) AS (
    SELECT user_id, 0, user_id FROM account_reviews WHERE compromised
    UNION ALL
    SELECT b.user_id, min(hops) + 1, min(nearest_source)
    FROM reached JOIN uses a USING (user_id) JOIN uses b USING (ip)
    WHERE b.user_id NOT IN (SELECT user_id FROM recurring.reached)
    GROUP BY b.user_id
)
SELECT * FROM reached
