-- Failure runs among the timely logins of the feed, and three transaction rules by time of arrival.
WITH objects AS (
    SELECT DISTINCT seq, topic, received_ms,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM raw_event_feed
),
messages AS (
    SELECT *, body ->> '$.userId' AS user_id, body ->> '$.status' AS status,
           CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(body ->> '$.timestamp' AS BIGINT) END AS time_ms,
           CASE WHEN json_type(body, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN try_cast(body ->> '$.amount' AS DOUBLE) END AS amount
    FROM objects
    WHERE json_type(body, '$.userId') = 'VARCHAR'
),
timely AS (
    SELECT * FROM messages
    WHERE topic = 'login' AND time_ms IS NOT NULL
    QUALIFY max(time_ms::HUGEINT) OVER (ORDER BY received_ms, seq) - time_ms < 5000
),
rules (rule_name, threshold, fewest, most, bound) AS (
    VALUES ('large_transactions', 10000, 3, 3, 300000), ('quick_pair', 5000, 2, 2, 60000),
           ('high_frequency', 1000, 5, NULL, 1800000)
),
seen AS (
    SELECT *, row_number() OVER (PARTITION BY rule_name, user_id ORDER BY received_ms, seq) AS n
    FROM messages JOIN rules ON amount > threshold
    WHERE topic = 'transaction'
)
SELECT 'failure_run' AS rule_name, user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
       time_ms AS start_time, lead(time_ms, 2) OVER w AS end_time, 3::BIGINT AS n_events
FROM timely
WINDOW w AS (PARTITION BY user_id ORDER BY time_ms, seq)
QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
    AND end_time::HUGEINT - start_time < 300000
UNION ALL
SELECT rule_name, user_id, a.seq, b.seq, a.received_ms, b.received_ms, b.n - a.n + 1 AS n_events
FROM seen a JOIN seen b USING (rule_name, user_id)
WHERE n_events BETWEEN a.fewest AND coalesce(a.most, n_events)
  AND b.received_ms::HUGEINT - a.received_ms < a.bound
