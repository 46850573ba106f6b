-- Three straight errors of one user inside a day.
SELECT user_id, event_id AS first_event_id, lead(event_id, 2) OVER w AS last_event_id,
       lead(epoch_us(ts), 2) OVER w - epoch_us(ts) AS span_us
FROM events
WHERE user_id IS NOT NULL AND ts IS NOT NULL
WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id, event_type IS DISTINCT FROM 'error')
QUALIFY event_type = 'error' AND lead(event_type) OVER w = 'error'
    AND lead(event_type, 2) OVER w = 'error' AND span_us < 86400000000
