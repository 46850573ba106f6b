-- Grows each visit's sequences by one name at a time, always at the earliest place.
WITH RECURSIVE timed AS (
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
contained AS (
    SELECT entryid, [event_name] AS steps, min(n) AS ends_at FROM visits GROUP BY entryid, event_name
    UNION ALL
    SELECT entryid, list_append(steps, event_name), min(n)
    FROM contained JOIN visits USING (entryid)
    WHERE n > ends_at AND len(steps) < 4
    GROUP BY entryid, steps, event_name
)
SELECT steps[1] AS step_1, steps[2] AS step_2, steps[3] AS step_3, steps[4] AS step_4,
       count(*) AS n_visits
FROM contained
WHERE len(steps) >= 2
GROUP BY steps
HAVING 20 * count(*) >= (SELECT count(DISTINCT entryid) FROM visits)
