-- Logins that lag the latest earlier arrival by each delay or more.
WITH lags AS (
    SELECT status, (max(timestamp_ms) OVER earlier)::HUGEINT - timestamp_ms AS lag_ms
    FROM login_events
    WINDOW earlier AS (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT delay_ms::BIGINT AS delay_ms, count(lag_ms) AS n_late,
       count(*) FILTER (status = 'FAIL') AS n_late_failures,
       count(lag_ms) / nullif((SELECT count(*) FROM login_events), 0) AS late_share
FROM unnest([1000, 5000, 30000, 300000, 3600000, 86400000]) delays(delay_ms)
LEFT JOIN lags ON lag_ms >= delay_ms
GROUP BY delay_ms
