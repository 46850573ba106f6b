-- Each login message's fields, or its first fault.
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
judged AS (
    SELECT *,
           CASE WHEN body IS NULL THEN 'not_json'
                WHEN time_ms IS NULL THEN 'bad_time'
                WHEN json_type(body, '$.userId') NOT IN ('VARCHAR', 'NULL')
                  OR json_type(body, '$.status') NOT IN ('VARCHAR', 'NULL')
                  OR json_type(body, '$.ip') NOT IN ('VARCHAR', 'NULL') THEN 'bad_field'
                ELSE 'ok' END AS verdict,
           if(verdict = 'ok', body, NULL) AS good
    FROM messages
)
SELECT seq, verdict, good ->> '$.userId' AS user_id, good ->> '$.status' AS status,
       if(verdict = 'ok', time_ms, NULL) AS timestamp_ms, good ->> '$.ip' AS ip
FROM judged
