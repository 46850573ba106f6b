-- The mean negative log probability of each visit's transitions.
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
transitions AS (
    SELECT a.entryid,
           (count(*) OVER (PARTITION BY a.event_name, b.event_name) + 1)
           / (count(*) OVER (PARTITION BY a.event_name)
              + (SELECT count(DISTINCT event_name) FROM visits)) AS probability
    FROM visits a
    JOIN visits b ON b.entryid = a.entryid AND b.n = a.n + 1
)
SELECT entryid, count(*) AS n_transitions, avg(-ln(probability)) AS surprise
FROM transitions
GROUP BY entryid
