-- Three rules and the audit log by the clock in New York. Far times are moved by 400-year cycles.
-- NaN is recognised by its text: DuckDB folds isnan() away on Parquet statistics, which omit NaN.
WITH rules (tag, threshold, fewest, most, bound) AS (
    VALUES ('ALERT', 10000, 3, 3, 300000), ('QUICK_PATTERN', 5000, 2, 2, 60000),
           ('HIGH_FREQUENCY', 1000, 5, NULL, 1800000)
),
seen AS (
    SELECT *, row_number() OVER (PARTITION BY tag, user_id ORDER BY system_timestamp, seq) AS n
    FROM transaction_events JOIN rules ON amount > threshold
    WHERE user_id IS NOT NULL AND amount::VARCHAR NOT LIKE '%nan'
),
entries AS (
    SELECT tag, user_id, a.seq AS first_seq, b.seq AS last_seq, b.system_timestamp AS time,
           b.n - a.n + 1 AS n_events
    FROM seen a JOIN seen b USING (tag, user_id)
    WHERE n_events BETWEEN a.fewest AND coalesce(a.most, n_events)
      AND b.system_timestamp::HUGEINT - a.system_timestamp < a.bound
    UNION ALL
    SELECT 'TRANSACTION', user_id, seq, seq, system_timestamp, 1 FROM transaction_events
),
dated AS (
    SELECT *, 146097 * 86400000::BIGINT AS cycle,
           epoch_ms(if(time BETWEEN -cycle AND cycle, time, time % cycle + sign(time) * cycle)) AS utc
    FROM entries
)
SELECT tag, first_seq, last_seq,
       format('{}> [{}] {} x{}', tag,
              strftime(utc AT TIME ZONE 'UTC' AT TIME ZONE 'America/New_York', '%H:%M:%S'),
              coalesce(user_id, 'null'), n_events) AS line
FROM dated
