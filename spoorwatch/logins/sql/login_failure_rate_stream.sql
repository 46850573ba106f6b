-- All logins and failures per five minutes. No period starts before the earliest 64-bit time.
SELECT greatest(timestamp_ms::HUGEINT - (timestamp_ms % 300000 + 300000) % 300000,
                -9223372036854775808)::BIGINT AS period_start,
       count(*) AS n_logins, count(*) FILTER (status = 'FAIL') AS n_failures,
       n_failures / n_logins AS failure_share
FROM login_events
GROUP BY period_start
