-- Each definition's first fault, or its number of starting logins.
WITH judged AS (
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
)
SELECT pattern_name, verdict,
       CASE WHEN verdict = 'ok' THEN (
           SELECT count(*) FROM login_events
           WHERE if(key_field = 'ip', ip, user_id) IS NOT NULL
             AND (stages[1].status IS NULL OR status = stages[1].status)
             AND (stages[1].ip_prefix IS NULL OR starts_with(ip, stages[1].ip_prefix))
       ) END AS n_starts
FROM judged
