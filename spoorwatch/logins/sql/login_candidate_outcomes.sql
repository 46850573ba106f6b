-- The fate of the run that each failure starts.
WITH candidates AS (
    SELECT user_id, seq AS first_seq, timestamp_ms::HUGEINT + 300000 AS deadline,
           coalesce(lead(timestamp_ms) OVER w < deadline, false) AS has_second,
           coalesce(lead(timestamp_ms, 2) OVER w < deadline, false) AS has_third,
           coalesce(lead(status) OVER w = 'FAIL', false) AS second_fails,
           coalesce(lead(status, 2) OVER w = 'FAIL', false) AS third_fails
    FROM login_events
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL'
)
SELECT user_id, first_seq,
       CASE WHEN has_second AND NOT second_fails OR has_third AND NOT third_fails THEN 'broken'
            WHEN has_third THEN 'matched'
            WHEN deadline + 5000 <= (SELECT max(timestamp_ms) FROM login_events) THEN 'expired'
            ELSE 'open' END AS outcome,
       1 + (has_second AND second_fails)::INT
         + (has_third AND second_fails AND third_fails)::INT AS n_failures
FROM candidates
