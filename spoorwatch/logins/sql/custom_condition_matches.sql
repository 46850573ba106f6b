-- A success from outside and the first later login from a private network.
WITH addressed AS (
    SELECT *, [try_cast(part AS INT) FOR part IN string_split(ip, '.')] AS octets,
           regexp_full_match(ip, '[0-9]{1,3}(\.[0-9]{1,3}){3}') AND list_max(octets) <= 255
               AND (octets[1] = 10
                    OR octets[1] = 172 AND octets[2] BETWEEN 16 AND 31
                    OR octets[1] = 192 AND octets[2] = 168) AS is_private
    FROM login_events
),
logins AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp_ms, seq) AS n
    FROM addressed
    WHERE user_id IS NOT NULL
)
SELECT a.user_id, a.seq AS first_seq, b.seq AS last_seq, a.ip || ' -> ' || b.ip AS line
FROM logins a
ASOF JOIN (FROM logins WHERE is_private) b ON b.user_id = a.user_id AND b.n > a.n
WHERE a.status = 'SUCCESS' AND NOT a.is_private
  AND b.timestamp_ms::HUGEINT - a.timestamp_ms < 120000
