-- Three straight failures in the feed, by each of its two clocks.
WITH objects AS (
    SELECT DISTINCT seq, received_ms,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS body
    FROM raw_event_feed
    WHERE topic = 'login'
),
messages AS (
    SELECT *, CASE WHEN json_type(body, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                   THEN try_cast(body ->> '$.timestamp' AS BIGINT) END AS time_ms
    FROM objects
),
logins AS (
    SELECT seq, body ->> '$.userId' AS user_id, body ->> '$.status' AS status,
           unnest(['event', 'arrival']) AS time_basis, unnest([time_ms, received_ms]) AS timestamp_ms
    FROM messages
    WHERE time_ms IS NOT NULL AND json_type(body, '$.userId') = 'VARCHAR'
),
alerts AS (
    SELECT time_basis, user_id, seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
           timestamp_ms AS start_time, lead(timestamp_ms, 2) OVER w AS end_time
    FROM logins
    WHERE user_id IS NOT NULL
    WINDOW w AS (PARTITION BY time_basis, user_id ORDER BY timestamp_ms, seq)
    QUALIFY status = 'FAIL' AND lead(status) OVER w = 'FAIL' AND lead(status, 2) OVER w = 'FAIL'
        AND end_time::HUGEINT - start_time < 300000
)
SELECT * FROM alerts
