-- Every attempt once.
SELECT min(seq) AS first_seq, user_id, status, timestamp_ms, ip,
       count(*) AS n_copies, max(delivery_no) AS last_delivery_no
FROM login_events
GROUP BY user_id, status, timestamp_ms, ip
