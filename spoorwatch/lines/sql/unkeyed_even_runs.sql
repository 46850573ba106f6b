-- Three straight even values among all good lines.
WITH parsed AS (
    SELECT *, split_part(line, ',', 1) AS key_text, split_part(line, ',', 2) AS value_text,
           try_cast(value_text AS INT) AS number,
           CASE WHEN value_text = '' THEN 'no_value'
                WHEN NOT regexp_full_match(value_text, '[+-]?[0-9]+') THEN 'not_integer'
                WHEN number IS NULL THEN 'out_of_range'
                ELSE 'ok' END AS verdict
    FROM text_lines
)
SELECT seq AS first_seq, lead(seq, 2) OVER w AS last_seq,
       received_ms AS start_time, lead(received_ms, 2) OVER w AS end_time,
       number::BIGINT + lead(number) OVER w + lead(number, 2) OVER w AS value_sum
FROM parsed
WHERE verdict = 'ok'
WINDOW w AS (ORDER BY received_ms, seq)
QUALIFY number % 2 = 0 AND lead(number) OVER w % 2 = 0 AND lead(number, 2) OVER w % 2 = 0
    AND end_time::HUGEINT - start_time < 20000
