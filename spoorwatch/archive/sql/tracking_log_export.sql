-- Every tracking record in its text form.
WITH printed AS (
    SELECT seq, coalesce(COLUMNS(* EXCLUDE (seq)), 'null') FROM tracking_events
)
SELECT seq,
       printf($$EventLog{time='%s', entryid='%s', event='%s', project='%s', type='%s', $$
              || $$trackSign='%s', operationNname='%s', locationType='%s', isLogin='%s', $$
              || $$platformName='%s', productCode='%s', positionFullName='%s'}$$,
              log_time, entryid, event_name, project, log_type, track_sign, operation_nname,
              location_type, is_login, platform_name, product_code, position_full_name) AS line
FROM printed
