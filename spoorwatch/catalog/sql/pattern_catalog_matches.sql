-- Walks every candidate of every valid pattern, one stage at a time.
WITH RECURSIVE judged AS (
    SELECT *,
           CASE WHEN key_field IS NULL OR key_field NOT IN ('user_id', 'ip') THEN 'bad_key'
                WHEN coalesce(within_ms, 0) <= 0 THEN 'bad_bound'
                WHEN coalesce(len(stages), 0) = 0 THEN 'no_stages'
                WHEN list_unique([s.stage_name FOR s IN stages]) < len(stages) THEN 'bad_name'
                WHEN list_min([s.min_count FOR s IN stages]) < 1
                  OR list_count([s.min_count FOR s IN stages]) > 0 AND len(stages) > 1
                THEN 'bad_repetition'
                ELSE 'ok' END AS verdict
    FROM pattern_catalog
),
events AS (
    SELECT *, if(key_field = 'ip', ip, user_id) AS key_value,
           row_number() OVER (PARTITION BY pattern_name, key_value ORDER BY timestamp_ms, seq) AS n
    FROM judged JOIN login_events ON verdict = 'ok' AND if(key_field = 'ip', ip, user_id) IS NOT NULL
),
fits AS (
    SELECT pattern_name, key_value, stage_no, n, seq, timestamp_ms::HUGEINT AS time_ms, within_ms,
           stage.is_strict, stage.min_count, stage_no = len(stages) AS is_last,
           row_number() OVER (PARTITION BY pattern_name, key_value, stage_no ORDER BY n) AS fit_no,
           lag(n, 1, 1) OVER (PARTITION BY pattern_name, key_value, stage_no ORDER BY n) AS previous_n
    FROM (SELECT *, unnest(stages) AS stage, generate_subscripts(stages, 1) AS stage_no FROM events)
    WHERE (stage.status IS NULL OR status = stage.status)
      AND (stage.ip_prefix IS NULL OR starts_with(ip, stage.ip_prefix))
),
moves AS (
    SELECT *, unnest(if(is_strict, [n - 1], range(previous_n, n))) AS from_n
    FROM fits
    WHERE stage_no > 1
),
walks AS (
    SELECT pattern_name, key_value, stage_no, n, seq AS first_seq, seq AS last_seq,
           time_ms + within_ms AS deadline, is_last
    FROM fits
    WHERE stage_no = 1 AND min_count IS NULL
    UNION ALL
    SELECT f.pattern_name, f.key_value, f.stage_no, f.n, first_seq, f.seq, deadline, f.is_last
    FROM walks w
    JOIN moves f ON f.pattern_name = w.pattern_name AND f.key_value = w.key_value
        AND f.stage_no = w.stage_no + 1 AND f.from_n = w.n
    WHERE f.time_ms < deadline
)
SELECT pattern_name, key_value, first_seq, last_seq, stage_no AS n_events FROM walks WHERE is_last
UNION ALL
SELECT pattern_name, key_value, a.seq, b.seq, b.fit_no - a.fit_no + 1
FROM (FROM fits WHERE min_count IS NOT NULL) a JOIN fits b USING (pattern_name, key_value)
WHERE b.fit_no - a.fit_no + 1 >= a.min_count AND b.time_ms - a.time_ms < a.within_ms
